"""The five views, stored and kept up to date from changed quarters alone.

Every view but that of the hospitals follows from sums per procedure,
authority and quarter, which can be added up again.  These sums are stored by
quarter, next to the views.  Hospitals are only compared with others in the
same quarter, so their view is stored by quarter itself.

The stored views remember which snapshot of the fact table they show.  An
update compares its quarters with those of the newest snapshot, reads the facts
of the quarters that were written since, and takes all others as they are.  A
last small file makes the new views current, all five at once; until then
readers find the old ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..schema import FACT_SCHEMA
from ..sources.store import SnapshotTable, VersionedFolder, new_id
from . import views as V
from .jobs import row_changes

OUTLIERS = "hospital_outliers"

#: What names a row of each view.
VIEW_KEYS = {
    "covid_recovery": ("period_sort_key",),
    "regional_wait_times": ("health_authority", "period_sort_key"),
    "procedure_volume_trends": ("procedure_group", "fiscal_year_start"),
    "benchmark_compliance": ("procedure_group", "health_authority", "period_sort_key"),
    "hospital_outliers": ("hospital_name", "health_authority", "procedure_group", "period_sort_key"),
}
#: Columns whose value is open where rows tie, so that they say nothing about a change.
OPEN_COLUMNS = {"procedure_volume_trends": ("rank_by_waiting",)}

STATE = "facts string, sums string, hospitals string, views string"


@dataclass(frozen=True)
class Stand:
    """Which stored versions belong together: of the facts, their sums, the hospitals' view and the other views."""

    facts: str
    sums: str
    hospitals: str
    views: str


class StoredViews:
    """The five views under ``root``, of the fact table in a :class:`SnapshotTable`."""

    def __init__(self, spark: SparkSession, root: str, params: Params = DEFAULT):
        self.spark, self.root, self.params = spark, root.rstrip("/"), params
        none = spark.createDataFrame([], FACT_SCHEMA)
        self.sums = SnapshotTable(spark, f"{self.root}/quarter_sums", V.quarter_sums(none).schema)
        self.hospitals = SnapshotTable(spark, f"{self.root}/view_{OUTLIERS}", V.hospital_outliers(none, params, shared=False).schema)
        self.states = VersionedFolder(spark, f"{self.root}/stands")

    def stand(self) -> Stand | None:
        """The newest complete stand, or None if the views were never stored."""
        path = self.states.latest_path()
        return Stand(**self.spark.read.schema(STATE).json(path).first().asDict()) if path else None

    def read(self, name: str, stand: Stand | None = None) -> DataFrame:
        """View ``name`` as it is now, or as it was at an earlier stand."""
        stand = stand or self.stand()
        if stand is None:
            raise ValueError(f"no views are stored in {self.root}")
        if name == OUTLIERS:
            return self.hospitals.read(stand.hospitals)
        return self.spark.read.parquet(f"{self.root}/view_{name}/v={stand.views}")

    def update(self, facts: SnapshotTable) -> Stand:
        """Bring the views up to the newest snapshot of ``facts``.

        Only quarters written since the last update are read.  Without any,
        and without quarters that dropped out, nothing is written.
        """
        before, newest = self.stand(), facts.versions()[-1]
        leaves = facts.leaves(newest)
        shown = facts.leaves(before.facts) if before else []
        if before and sorted(shown) == sorted(leaves):
            return before
        same = {(y, q) for y, q, _ in set(shown) & set(leaves)}
        changed = facts.read_leaves([leaf for leaf in leaves if leaf[:2] not in same])
        sums = self._follow(self.sums, before and before.sums, V.quarter_sums(changed), same)
        hospitals = self._follow(self.hospitals, before and before.hospitals, V.hospital_outliers(changed, self.params), same)
        version = new_id()
        for name, rows in V.views_of_sums(self.sums.read(sums), self.params).items():
            rows.write.parquet(f"{self.root}/view_{name}/v={version}")
        stand = Stand(newest, sums, hospitals, version)
        self.spark.createDataFrame([tuple(vars(stand).values())], STATE).coalesce(1).write.json(self.states.new_path())
        return stand

    def _follow(self, table: SnapshotTable, version: str | None, rows: DataFrame, same: set[tuple[int, int]]) -> str:
        """Add the rows of changed quarters to those that ``version`` holds of the others."""
        kept = [leaf for leaf in table.leaves(version) if leaf[:2] in same] if version else []
        return table.commit(kept + table.stage(rows).leaves)

    def changes(self, before: Stand, after: Stand) -> DataFrame:
        """``view_name`` and its rows ``added``, ``removed``, ``changed`` and ``unchanged`` between two stands.

        Rows are matched by the view's key.  Of the hospitals' view, quarters
        that both stands share are counted, not compared.
        """
        parts = []
        for name in V.VIEW_NAMES:
            old, new, shared = self.read(name, before), self.read(name, after), None
            if name == OUTLIERS:
                was, now = self.hospitals.leaves(before.hospitals), self.hospitals.leaves(after.hospitals)
                both = set(was) & set(now)
                old, new = (self.hospitals.read_leaves([leaf for leaf in side if leaf not in both]) for side in (was, now))
                shared = self.hospitals.read_leaves(sorted(both)).select(F.lit("unchanged").alias("change"))
            columns = [c for c in new.columns if c not in OPEN_COLUMNS.get(name, ())]
            found = row_changes(old, new, columns, VIEW_KEYS[name]).select("change")
            found = found.unionByName(shared) if shared is not None else found
            counts = [F.count_if(F.col("change") == kind).alias(kind) for kind in ("inserted", "deleted", "updated", "unchanged")]
            parts.append(found.agg(*counts).select(F.lit(f"view_{name}").alias("view_name"), F.col("inserted").alias("added"), F.col("deleted").alias("removed"), F.col("updated").alias("changed"), "unchanged"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
