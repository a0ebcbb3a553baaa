"""DuckDB SQL equivalents of the ``preparation`` queries."""

from collections.abc import Sequence

from foldwright.queries.catalog import NUMERIC_FEATURES, TEXT_FEATURES
from foldwright.queries.common_sql import LISTINGS, WHITE_SPACE, each, present

_NUMERIC_VALUE = present("$::DOUBLE")


def most_frequent(train: str = "price_train") -> str:
    """Return a SQL template for the most frequent non-null value of column ``$``."""
    return f"""(
        SELECT $ FROM {train} WHERE $ IS NOT NULL GROUP BY $ ORDER BY count(*) DESC, $ LIMIT 1)"""


def digits(code: str, num_levels: str, min_levels: int) -> str:
    """Build SQL to encode ``code`` as bits sized for ``num_levels``; empty below ``min_levels``."""
    bit_width = f"if({num_levels} < {min_levels}, 0, length(bin({num_levels})))"
    bit_expr = f"(coalesce({code}, 0) >> k & 1)::INT"
    return f"list_transform(range({bit_width} - 1, -1, -1), lambda k: {bit_expr})"


def preprocess_sql(
    train: str,
    source: str,
    passthrough_cols: str,
    text_cols: Sequence[str] = TEXT_FEATURES,
) -> str:
    """Build SQL to impute, encode and scale ``source`` features using statistics from ``train``.

    ``passthrough_cols`` are selected unchanged.
    """
    impute_exprs = f"""{each(f"coalesce($, {most_frequent('train')}) AS $", text_cols)},
        {each(f"coalesce({_NUMERIC_VALUE}, $_mean) AS $", NUMERIC_FEATURES)}"""
    mean = f"if(min({_NUMERIC_VALUE}) = max({_NUMERIC_VALUE}), min({_NUMERIC_VALUE}), avg({_NUMERIC_VALUE}))"
    codes_cte = """$_codes AS (
        SELECT $ AS $_level, row_number() OVER (ORDER BY min(id)) AS $_code
        FROM filled GROUP BY $)"""
    return f"""
    WITH train AS (SELECT * FROM {train}),
    means AS (SELECT {each(f"coalesce({mean}, 0) AS $_mean", NUMERIC_FEATURES)} FROM train),
    filled AS (SELECT id, {impute_exprs} FROM train, means),
    spreads AS (
        SELECT {each("count(DISTINCT $) AS $_levels", text_cols)},
            {each("coalesce(nullif(stddev_pop($), 0), 1) AS $_deviation", NUMERIC_FEATURES)}
        FROM filled),
    {each(codes_cte, text_cols)}
    SELECT {passthrough_cols}, {each(digits("$_code", "$_levels", 2) + " AS $_bits", text_cols)},
        {each("($ - $_mean) / $_deviation AS $", NUMERIC_FEATURES)}
    FROM (SELECT {passthrough_cols}, {impute_exprs}, means.*, spreads.* FROM {source}, means, spreads)
    {each("LEFT JOIN $_codes ON $ = $_level", text_cols, " ")}
    """


def _with_name_parts(source: str) -> str:
    whitespace = f"[{WHITE_SPACE}]+"
    word = f"[^{WHITE_SPACE}]+"
    return rf"""(
    SELECT * EXCLUDE (head, tail), nullif(if(head = '', tail, head), '') AS first_name,
        if(head = '', NULL, tail) AS last_name
    FROM (
        SELECT *, regexp_replace(name, '({whitespace})?({word})?({whitespace})?\z', '') AS head,
            regexp_extract(name, '({word})({whitespace})?\z', 1) AS tail
        FROM {source}))"""


COMPLETE_LISTINGS = f"""
SELECT * FROM price_underlying
WHERE COLUMNS(*) IS NOT NULL AND {each("NOT isnan($)", ["weight_kg", "tax_rate", "price"], " AND ")}
"""

SEQUENTIAL_IDS = """
SELECT line_no, row_number() OVER (ORDER BY line_no) AS row_no,
    row_no + (SELECT coalesce(max(id), 0) FROM price_train) AS id
FROM price_underlying
"""

FILLED_BY_TYPE = f"""
SELECT dataset, id, {each("coalesce($, 'missing') AS $", TEXT_FEATURES)},
    {each(f"coalesce({present('$')}, -1) AS $", NUMERIC_FEATURES)}
FROM {LISTINGS}
"""

_MEAN_FILL_TEMPLATE = f"coalesce({_NUMERIC_VALUE}, (SELECT avg({_NUMERIC_VALUE}) FROM price_train), 0) AS $"
FILLED_WITH_MEAN = (
    f"SELECT dataset, id, {each(_MEAN_FILL_TEMPLATE, NUMERIC_FEATURES)} FROM {LISTINGS}"
)

FILLED_WITH_MOST_FREQUENT = f"""
SELECT dataset, id, {each(f"coalesce($, {most_frequent()}) AS $", TEXT_FEATURES)} FROM {LISTINGS}
"""

_CODES_WITH_NULL = """LEFT JOIN (
    SELECT $ AS $_level, row_number() OVER (ORDER BY $ IS NULL, min(id)) AS $_code
    FROM price_train GROUP BY $) ON $ IS NOT DISTINCT FROM $_level"""
BINARY_DIGITS = f"""
SELECT dataset, id, {each(digits("$_code", "$_levels", 1) + " AS $_bits", TEXT_FEATURES)}
FROM {LISTINGS} {each(_CODES_WITH_NULL, TEXT_FEATURES, " ")},
    (SELECT {each("count(DISTINCT [$]) AS $_levels", TEXT_FEATURES)} FROM price_train)
"""

_ONE_HOT_COLUMNS = ("material", "size_class")
_ONE_HOT_TEMPLATE = (
    "list_transform($_levels[2:], lambda l: (l IS NOT DISTINCT FROM $)::INT) AS $_flags"
)
ONE_HOT_FLAGS = f"""
SELECT dataset, id, {each(_ONE_HOT_TEMPLATE, _ONE_HOT_COLUMNS)}
FROM {LISTINGS}, (
    SELECT {each("coalesce(list_sort(list_distinct(list($))), []) AS $_levels", _ONE_HOT_COLUMNS)}
    FROM price_train)
"""

_SCALE_TEMPLATE = f"""({_NUMERIC_VALUE} - (SELECT avg({_NUMERIC_VALUE}) FROM price_train))
    / (SELECT coalesce(nullif(stddev_pop({_NUMERIC_VALUE}), 0), 1) FROM price_train) AS $"""
STANDARD_SCALED = (
    f"SELECT dataset, id, {each(_SCALE_TEMPLATE, NUMERIC_FEATURES)} FROM {LISTINGS}"
)

NAME_PARTS = f"SELECT id, first_name, last_name FROM {_with_name_parts('price_train')}"

PREPARED_WITH_NAME_PARTS = preprocess_sql(
    _with_name_parts("price_train"),
    _with_name_parts(LISTINGS),
    "dataset, id",
    ["first_name", "last_name", *TEXT_FEATURES[1:]],
)

PREPARED_TEST_LISTINGS = preprocess_sql("price_train", "price_test", "id")
