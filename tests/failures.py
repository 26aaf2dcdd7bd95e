"""Table stores for fault injection."""

from pyspark.sql import DataFrame

from plantilla.model.schema import Table
from plantilla.sources.store import WriteMode, TableStore


class FailingStore(TableStore):
    """A store at the same root as `store` whose loads into `table` fail after writing one row."""

    def __init__(self, store: TableStore, table: Table) -> None:
        super().__init__(store.spark, store.root)
        self.table = table

    def write_files(self, table: Table, rows: DataFrame, load_dir: str) -> None:
        super().write_files(
            table, rows.limit(1) if table == self.table else rows, load_dir
        )
        if table == self.table:
            raise ConnectionError("made-up loss of the cluster")


class FailingAfterCommitStore(TableStore):
    """A store at the same root as `store` that raises after committing a load into `table`."""

    def __init__(self, store: TableStore, table: Table) -> None:
        super().__init__(store.spark, store.root)
        self.table = table

    def commit(
        self, table: Table, rows: DataFrame, mode: WriteMode, label: str
    ) -> None:
        previous_loads = self.loads(self.table)
        super().commit(table, rows, mode, label)
        if self.loads(self.table) != previous_loads:
            raise ConnectionError("made-up loss of the cluster")
