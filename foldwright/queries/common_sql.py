"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from foldwright.functions.csv import MISSING_TOKENS

WHITE_SPACE = r"\s\v\x{85}\pZ"
CSV_FIELD = '(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?'

LISTINGS = """(
    SELECT 'train' AS dataset, * FROM price_train
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM price_test)"""


def each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Render the template for each name, substituting it for every ``$``, and join the results."""
    return separator.join(template.replace("$", str(name)) for name in names)


def present(value: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def percent(count: str, total: str) -> str:
    """Return SQL for 100 * count / total, rounded half-even to two decimals with integer math."""
    hundredths = f"({count} * 10000 // {total})"
    remainder = f"({count} * 10000 % {total})"
    rounds_up = f"2 * {remainder} > {total} OR 2 * {remainder} = {total} AND {hundredths} % 2 = 1"
    return f"CASE WHEN {total} > 0 THEN ({hundredths} + ({rounds_up})::INT) / 100 END"


def fields(line: str = "line") -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields."""
    quoted_text, suffix = (
        f"""regexp_extract(f, '(?s)^"((?:[^"]|"")*)"(.*)', {n})""" for n in (1, 2)
    )
    return f"""list_transform(
        regexp_extract_all({line} || ',', '({CSV_FIELD}),', 1),
        lambda f: if(f LIKE '"%', replace({quoted_text}, '""', '"') || {suffix}, f))"""


def is_well_quoted(line: str = "line") -> str:
    """Return SQL that checks whether a CSV line contains only well-formed fields."""
    return f"regexp_full_match({line} || ',', '(({CSV_FIELD}),)+')"


def is_missing(field: str) -> str:
    """Return SQL that checks whether a CSV field is a missing-value token."""
    tokens = each("'$'", MISSING_TOKENS)
    return f"{field} IN ({tokens})"


def parse_integer(field: str, data_type: str = "BIGINT") -> str:
    """Return SQL that parses a CSV field as an integer, yielding null if it is invalid."""
    value = f"TRY_CAST(trim({field}) AS {data_type})"
    return f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') THEN {value} END"


def parse_double(field: str) -> str:
    """Return SQL that parses a CSV field as a double, yielding null if it is invalid."""
    pattern = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({field}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN {value} END"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\\z', '', 'g')"
