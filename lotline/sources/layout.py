"""Path conventions for raw directories and the data lake root."""

from dataclasses import dataclass

from lotline.sources.tables import Table


def source_path(raw_dir: str, table: Table) -> str:
    """Return the path of the Parquet file or directory for a raw or master table."""
    return f"{raw_dir}/{table.name}.parquet"


@dataclass(frozen=True)
class LakeLayout:
    """Directory layout under a data lake root."""

    root: str

    @property
    def master(self) -> str:
        """Directory of the active master data, with the same layout as the raw directory."""
        return f"{self.root}/master"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def releases(self) -> str:
        """Directory of published gold snapshots. Reports read from here once a release exists."""
        return f"{self.root}/releases"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def runs(self) -> str:
        """Directory of the change log, which records every change since the lake was built."""
        return f"{self.root}/changes"

    def changes(self, run_id: int) -> str:
        """Return the directory that records one run's changes to silver."""
        return f"{self.runs}/run-{run_id}"
