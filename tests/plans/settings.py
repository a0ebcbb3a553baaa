"""Table spec for the dataset used in the job tests."""

from foldwright.operators.schema import TableSpec

SPEC = TableSpec("Price", id_column="Key", ignore=("Tier",))
