"""Small edge-case tables: missing values, duplicates, ties, huge ids, hot keys and unusual strings.

All rows are synthetic test data, and the CSV lines are intentionally malformed.
"""

import math
import random
from datetime import datetime, timedelta

from foldwright.operators.weather import MEASUREMENTS

NAN = math.nan
NAMES = [
    None,
    "",
    " ",
    "NA",
    "missing",
    "-99",
    "Solo",
    "solo",
    "  padded ",
    " A  B\tC \n",
    "line\nbreak",
    "carriage\rreturn\r\n",
    "no\N{NO-BREAK SPACE}break",
    "wide\N{IDEOGRAPHIC SPACE}gap\N{IDEOGRAPHIC SPACE}",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{CHAIR} seat",
    "\N{FULLWIDTH TILDE}",
    'say "hi", \\ then',
    '"',
    "#hash\\",
    "long " * 3000 + "tail",
]
NUMBER_TEXTS = [
    "7",
    " -3 ",
    "+4",
    "2.5",
    "1e3",
    ".5",
    "6.",
    "NA",
    "",
    "ten",
    "1_0",
    "1d",
    "0x1F",
]
NUMBER_TEXTS += [
    '"8"',
    '"1,5"',
    '"null"',
    "\t9",
    "Infinity",
    "2147483648",
    "9223372036854775808",
]
DATE_TEXTS = [
    "2020-02-29",
    "2019-02-29",
    " 2021-07-04 ",
    "1677-12-31",
    "1678-01-01",
    "2261-12-31",
]
DATE_TEXTS += [
    "2262-01-01",
    "2021-7-4",
    "2021-10-03T00",
    '"2021-03-06"',
    "",
    "soon",
    "2021-13-01",
]
FILE_NAMES = [
    "submission7.csv",
    "submission007.csv",
    "submission012.csv",
    "Submission40.csv",
]
FILE_NAMES += [
    "submission50.csv.bak",
    "submission60.csv\n",
    "submission.csv",
    "submission0.csv",
]
FILE_NAMES += ["submission\N{ARABIC-INDIC DIGIT NINE}.csv", f"submission{'9' * 19}.csv"]
FILE_NAMES += [
    f"submission{'9' * 18}.csv",
    "ensemble_submission03.csv",
    "submission8xcsv",
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every table, keyed by table name."""
    draw = random.Random(seed)
    listing_ids = _random_ids(draw, 240)
    reading_ids = _random_ids(draw, 900)
    test_ids = list(dict.fromkeys(listing_ids[:10] + _random_ids(draw, 50)))
    price_models = ["alder", "birch", "cedar", "Alder", "", "a/b=c"]
    tables = {
        "price_train": [
            (key, *_random_listing(draw), draw.uniform(10, 300), draw.randrange(4))
            for key in listing_ids
        ],
        "price_test": [(key, *_random_listing(draw, unseen=True)) for key in test_ids],
        "price_underlying": [
            (key, *_random_listing(draw, unseen=True), _random_number(draw))
            for key in _random_ids(draw, 200)
        ],
        "weather_train": [
            (key, *_random_reading(draw), draw.randrange(2)) for key in reading_ids
        ],
        "weather_test": [
            (key, *_random_reading(draw)) for key in _random_ids(draw, 400)
        ],
        "price_oof": _random_predictions(
            draw, [*listing_ids, 5], price_models, _random_number
        ),
        "price_fold_preds": [
            (key, model, fold, _random_number(draw), datetime(2024, 3, 1))
            for key in [*test_ids[5:], 5]
            for model in price_models
            for fold in draw.sample(range(1, 6), draw.randrange(6))
        ],
        "rain_scores": [
            *_random_predictions(
                draw, [*reading_ids[:300], 5], ["fern", "moss"], _random_probability
            ),
            (reading_ids[0], "lonely", 1, 0.25, datetime(2024, 3, 1)),
        ],
        "grade_scores": [
            (key, fold, _random_scores(draw, [4, 4, 4, 4, 3, 5]))
            for key in [*listing_ids[:80], 5]
            for fold in (1, 2, 4)
        ],
        "tuning_trials": [
            _random_trial(draw, trial_number) for trial_number in range(300)
        ],
        "output_files": [
            (folder, name, None, None)
            for folder in ["main/submissions", "Main/submissions", "", *"abcdefghijkl"]
            for name in draw.sample(FILE_NAMES, 3)
        ],
        "csv_lines": _random_csv_lines(draw),
    }
    for name in (
        "price_oof",
        "price_fold_preds",
        "rain_scores",
        "grade_scores",
        "tuning_trials",
    ):
        rows = tables[name]
        rows += [*draw.sample(rows, 40), *[draw.choice(rows)] * (len(rows) // 2)]
    for rows in tables.values():
        draw.shuffle(rows)
    return tables


def _random_ids(draw: random.Random, count: int) -> list[int]:
    """Generate a non-contiguous mix of negative, small and very large ids."""
    offsets = draw.sample(range(10, 3 * count), count)
    return [offset + draw.choice([-(10**12), 0, 2**62]) for offset in offsets]


def _random_number(draw: random.Random, gaps: float = 0.2) -> float | None:
    return (
        draw.choice([None, NAN])
        if draw.random() < gaps
        else round(draw.uniform(-2, 40), 1)
    )


def _random_probability(draw: random.Random) -> float | None:
    return draw.choice(
        [None, NAN, 0.0, 0.5, 1.0, draw.random(), 0.3 + draw.random() * 1e-13]
    )


def _random_scores(
    draw: random.Random, lengths: list[int]
) -> list[float | None] | None:
    values = [0.0, 0.25, 0.25, 0.5, 1.0] * 8 + [None, NAN]
    return (
        draw.choices(values, k=draw.choice(lengths)) if draw.random() > 0.05 else None
    )


def _random_listing(draw: random.Random, unseen: bool = False) -> tuple:
    """Generate a listing. In train, currency and stock change are null and tax is constant."""
    return (
        draw.choice([draw.choice(NAMES), f"item {draw.randrange(500)}", "best seller"]),
        draw.choice([None, "only", *(["other"] if unseen else [])]),
        draw.choice(
            [None, "oak", "Oak", "", "\N{CHAIR}", "\N{FULLWIDTH TILDE}", "missing"]
        ),
        draw.choice(["small", "large", *([None, "huge"] if unseen else [])]),
        draw.choice([None, "EUR", "EUR"]) if unseen else None,
        draw.choice([None, 0, 3, 255]),
        draw.choice([_random_number(draw)] * 20 + [1e39] * unseen),
        draw.choice([None, -128, 127, 5]) if unseen else None,
        draw.choice([None, 0, 65535, 2**32 - 1]),
        draw.choice([None, NAN, 0.1, 0.1, 0.1, *([0.2] if unseen else [])]),
    )


def _random_reading(draw: random.Random) -> tuple:
    station = draw.choice(["hub", "hub", "Hub", None, "", f"st-{draw.randrange(40)}"])
    day = draw.choice(
        [None, 0, -(2**31), 2932897, 2932898, *draw.sample(range(1, 800), 9)]
    )
    return station, day, *(_random_number(draw, gaps=0.03) for _ in MEASUREMENTS)


def _random_predictions(
    draw: random.Random, ids: list[int], models: list[str], value_factory
) -> list[tuple]:
    start = datetime(2024, 3, 1)
    return [
        (
            key,
            model,
            draw.randint(1, 5),
            value_factory(draw),
            start + timedelta(draw.uniform(0, 14)),
        )
        for key in ids
        for model in models
        if draw.random() > 0.1
    ]


def _random_trial(draw: random.Random, trial_number: int) -> tuple:
    params = {
        "learning_rate": draw.random(),
        "max_depth": draw.choice([None, 4]),
        "trees": trial_number,
    }
    return (
        draw.choice(["big", "big", "Big", f"study-{draw.randrange(20)}"]),
        trial_number,
        draw.choice(["regression", "binary", "multiclass", "Binary", None]),
        draw.choice(["complete"] * 4 + ["pruned", "Complete"]),
        _random_scores(draw, [0, 1, 2, 2, 4]),
        draw.choice([params, params, None]),
        None,
    )


def _random_csv_lines(draw: random.Random) -> list[tuple]:
    def random_numeric_field(valid_rate: float = 0.8) -> str:
        return (
            str(draw.randrange(90))
            if draw.random() < valid_rate
            else draw.choice(NUMBER_TEXTS)
        )

    def random_field(column: str) -> str:
        if column == "day":
            return draw.choice(DATE_TEXTS)
        if column == "rainfall":
            return draw.choice(["yes", "no"] * 5 + ["Yes", " no", '"yes"', ""])
        if column in ("name", "brand", "size"):
            return draw.choice(
                ["na", "None", '"NA"', '""', " a ", '"a,""b"""', "c:\\", " NA"]
            )
        return random_numeric_field(0.97 if column in MEASUREMENTS else 0.8)

    def random_line(columns: list[str]) -> str:
        valid_line = ",".join(random_field(column.strip()) for column in columns)
        malformed_lines = [f"{valid_line},extra", "", f'{valid_line},"open']
        return valid_line if draw.random() < 0.9 else draw.choice(malformed_lines)

    weather_columns = ["day", *MEASUREMENTS, "rainfall"]
    export_header = "id,name,brand,size,drawers,weight,Price"
    headers_by_file = {
        ("rain_source", "b.csv"): ",".join(f" {name}\t" for name in weather_columns),
        ("rain_source", "B.csv"): ",".join(
            [*weather_columns[:1], *reversed(weather_columns[1:])]
        ),
        ("rain_source", "\N{CHAIR}.csv"): ",".join([*weather_columns, "cloud"]),
        ("rain_source", "\N{FULLWIDTH TILDE}.csv"): ",".join(
            weather_columns[:-2] + weather_columns[-1:]
        ),
        ("rain_source", "headless.csv"): ",".join(weather_columns),
        ("price_export", "b.csv"): export_header,
        ("price_export", "headless.csv"): export_header,
        ("outside_preds", "oof_1.csv"): "0",
        ("outside_preds", "test_2.csv"): "fold,Price,Price",
        ("outside_preds", "oof_3.csv"): "guess,id",
        ("outside_preds", "oof_4.csv"): "ID,price",
        ("outside_preds", "oof_5.csv"): "id",
        ("outside_preds", "Test_6.csv"): "",
        ("outside_preds", "headless.csv"): "id,Price",
        **{
            (f"{split}_{model}", name): "0"
            for split in ("oof", "test")
            for model in ("alder", "birch", "cedar")
            for name in ("f10.csv", "f9.csv")
        },
    }
    rows = [
        ("names", "only.csv", 0, 'a b,a_b,"c,""d""",,%, Größe²\N{NO-BREAK SPACE},x-y\t')
    ]
    for (folder, name), header in headers_by_file.items():
        rows += [] if name == "headless.csv" else [(folder, name, 0, header)]
        for line_no in draw.sample(range(1, 500), draw.randint(60, 120)):
            rows.append((folder, name, line_no, random_line(header.split(","))))
    return rows
