"""Separate and store accepted and quarantined rows.

Every validation step returns *validated* rows: the output columns plus a ``reject`` struct that is
null for a valid row and otherwise contains the raw input and the rejection ``cause``. This yields
both valid and invalid rows in a single pass over the input.
"""

from pyspark.sql import DataFrame

from tripscope.sources.stored import ReadableTable, StoredTable

STATUS_COLUMN = "status"


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter("reject IS NULL").drop("reject")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the raw input and rejection cause of the rows that failed validation."""
    return validated_df.filter("reject IS NOT NULL").select("reject.*")


def with_status(validated_df: DataFrame) -> DataFrame:
    """Add ``STATUS_COLUMN``, which partitions validated rows on write."""
    return validated_df.selectExpr(
        "*", f"IF(reject IS NULL, 'accepted', 'quarantined') AS {STATUS_COLUMN}"
    )


class ValidatedTable:
    """A stored table and its quarantine, which are written in one pass and committed together.

    They are stored in the partitions ``status=accepted`` and ``status=quarantined``.
    """

    def __init__(self, table: ReadableTable):
        self._stored = table

    def read(self) -> DataFrame:
        """Read the accepted rows."""
        return (
            self._stored.read()
            .filter(f"{STATUS_COLUMN} = 'accepted'")
            .drop(STATUS_COLUMN, "reject")
        )

    def quarantine(self) -> DataFrame:
        """Read the quarantined rows."""
        return (
            self._stored.read()
            .filter(f"{STATUS_COLUMN} = 'quarantined'")
            .select("reject.*")
        )


def write_validated(validated_df: DataFrame, root: str) -> ValidatedTable:
    """Overwrite the table at ``root`` and its quarantine with ``validated_df``."""
    table = StoredTable(validated_df.sparkSession, root, partition_by=[STATUS_COLUMN])
    table.replace(with_status(validated_df))
    return ValidatedTable(table)
