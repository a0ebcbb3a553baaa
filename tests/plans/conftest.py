"""Fixtures for a small CSV dataset whose column names differ from those of the query tables."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest


def generate_bag_listings(start_key: int, num_rows: int) -> pd.DataFrame:
    rng = np.random.default_rng(start_key)
    litres = rng.uniform(5, 40, num_rows)
    return pd.DataFrame(
        {
            "Key": range(start_key, start_key + num_rows),
            "Name": rng.choice(["Day Pack", "Big Duffel", "Tote", "NA"], num_rows),
            "Volume (l.)": np.where(rng.random(num_rows) < 0.05, np.nan, litres),
            "Price": 3 * litres + rng.normal(size=num_rows),
            "Tier": np.array(["low", "mid", "top"])[np.digitize(litres, [15, 30])],
        }
    )


@pytest.fixture(scope="session")
def shop(tmp_path_factory) -> SimpleNamespace:
    """Write train and test CSVs, plus secondary sources lacking IDs or target; return the paths."""
    csv_dir = tmp_path_factory.mktemp("shop")
    older_listings = generate_bag_listings(900, 150).assign(
        Price=lambda pdf: pdf["Price"].mask(pdf.index < 10)
    )
    tables = {
        "train": generate_bag_listings(1, 300),
        # Large enough to fit three classes even if tuning picks a minimum of 100 rows per leaf.
        "long_train": generate_bag_listings(2_001, 3_000),
        "test": generate_bag_listings(501, 40),
        "older": older_listings.drop(columns="Key"),
        "unpriced": older_listings.drop(columns="Price"),
    }
    for name, table in tables.items():
        table.to_csv(csv_dir / f"{name}.csv", index=False)
    return SimpleNamespace(**{name: str(csv_dir / f"{name}.csv") for name in tables})
