"""DuckDB SQL equivalents of the ``intake`` queries."""

from foldwright.queries.catalog import TEXT_FEATURES
from foldwright.queries.common_sql import (
    WHITE_SPACE,
    parse_double,
    each,
    fields,
    parse_integer,
    is_missing,
    is_well_quoted,
    present,
    strip_whitespace,
)

_HEADERS = (
    f"(SELECT folder, file_name, {fields()} AS names FROM csv_lines WHERE line_no = 0)"
)
_HEADER_FIELDS = f"""(
    SELECT folder, file_name, len(names) AS width, unnest(names) AS name,
        generate_subscripts(names, 1)::INT - 1 AS field_no
    FROM {_HEADERS})"""
_DATA_LINES = f"(SELECT *, {fields()} AS f FROM csv_lines WHERE line_no > 0)"

TYPED_LISTINGS = f"""
SELECT file_name, line_no, {parse_integer("f[1]")} AS id,
    if({is_missing("f[2]")}, NULL, f[2]) AS name,
    if({is_missing("f[3]")}, NULL, f[3]) AS brand,
    if({is_missing("f[4]")}, NULL, f[4]) AS size_class,
    {parse_integer("f[5]", "INT")} AS drawers, {parse_double("f[6]")} AS weight_kg, {parse_double("f[7]")} AS price
FROM {_DATA_LINES}
WHERE folder = 'price_export' AND {is_well_quoted()} AND len(f) = 7
    AND (id IS NOT NULL OR {is_missing("f[1]")})
    AND (drawers IS NOT NULL OR {is_missing("f[5]")})
    AND (weight_kg IS NOT NULL OR {is_missing("f[6]")})
    AND (price IS NOT NULL OR {is_missing("f[7]")})
"""

INFERRED_TYPES = f"""
WITH cells AS (
    SELECT h.folder, h.file_name, field_no, name AS column_name, f[field_no + 1] AS cell,
        if({is_missing("cell")}, NULL, cell) AS given
    FROM {_HEADER_FIELDS} h
    LEFT JOIN (SELECT * FROM {_DATA_LINES} WHERE {is_well_quoted()}) d
        ON h.folder = d.folder AND h.file_name = d.file_name AND width = len(f)
), typed AS (
    SELECT folder, file_name, field_no, column_name,
        CASE WHEN count(given) = 0 THEN 'double'
            WHEN count(given) = count({parse_integer("given")}) THEN 'bigint'
            WHEN count(given) = count({parse_double("given")}) THEN 'double'
            ELSE 'string' END AS data_type,
        count(cell) AS row_count, count(cell) - count(given) AS missing_count
    FROM cells GROUP BY ALL
)
SELECT *, if(data_type = 'string', 'categorical', 'numeric') AS column_role FROM typed
"""

CLEAN_HEADERS = rf"""
SELECT *, count(*) OVER (PARTITION BY folder, file_name, clean_name) > 1 AS collides
FROM (
    SELECT folder, file_name, field_no, name AS raw_name, {strip_whitespace("name")} AS trimmed_name,
        replace(regexp_replace(name, '[^\pL\pN_{WHITE_SPACE}-]', '', 'g'), ' ', '_') AS clean_name
    FROM {_HEADER_FIELDS})
"""

COLUMN_CHECKS = f"""
WITH files AS (
    SELECT folder, file_name, row_count,
        list_transform(coalesce(names, []), lambda n: {strip_whitespace("n")}) AS trimmed,
        list_sort(list_distinct(trimmed)) AS name_set
    FROM (SELECT folder, file_name, count(*) FILTER (line_no > 0) AS row_count
        FROM csv_lines GROUP BY ALL)
    LEFT JOIN {_HEADERS} USING (folder, file_name)
)
SELECT folder, file_name, len(trimmed)::INT AS column_count, row_count,
    list_contains(trimmed, 'id') AS has_id,
    list_has_any(trimmed, ['Price', 'rainfall']) AS has_target,
    name_set = first_value(name_set) OVER (PARTITION BY folder ORDER BY file_name) AS same_columns
FROM files
"""

LISTINGS_AFTER_CSV = f"""
SELECT * REPLACE ({each("nullif($, '') AS $", TEXT_FEATURES)},
    {each(present("$") + " AS $", ["weight_kg", "tax_rate", "price"])})
FROM price_train
"""

LOADED_PREDICTIONS = f"""
WITH layouts AS (
    SELECT folder, file_name, list_position(names, 'id') AS id_at,
        list_distinct(list_filter(names, lambda n: n != 'id')) AS others,
        coalesce(list_position(names, 'Price'),
            if(len(others) = 1, list_position(names, others[1]), NULL)) AS price_at
    FROM {_HEADERS} WHERE folder = 'outside_preds'
)
SELECT file_name, line_no,
    if(id_at IS NULL,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1
            + if(starts_with(file_name, 'test'), 300000, 0),
        {parse_integer("f[id_at]")}) AS id,
    {parse_double("f[price_at]")} AS price
FROM {_DATA_LINES} JOIN layouts USING (folder, file_name)
WHERE price_at IS NOT NULL
"""
