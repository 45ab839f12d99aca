"""Incremental replica of a database's recent clicks, so each batch fetches only those added since the previous one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.domain import PLATFORM_NAMES
from tapledger.sources import schemas
from tapledger.sources.database import Database
from tapledger.sources.scratch import stage
from tapledger.sources.tables import unify_clicks
from tapledger.streaming.job import StreamJob

# Number of most recent IDs to refetch, because transactions may commit out of ID order.
_OVERLAP_IDS = 1000


class ClickMirror:
    """Stores clicks and each platform's high-water mark (the highest ID fetched) in state tables of ``job``."""

    def __init__(self, job: StreamJob, database: Database):
        self.database = database
        self.clicks = job.state_table(
            "recent_clicks", schemas.CLICKS_SCHEMA, DataFrame.distinct
        )
        self.marks = job.state_table(
            "fetched_clicks", "os int, click_id bigint", _get_max_click_ids
        )

    def refresh(self, batch_id: int, since: Column | None) -> DataFrame:
        """Fetch new clicks for this batch and return all clicks at or after ``since``, possibly with older ones."""
        high_water_marks = dict(self.marks.read(before=batch_id).collect())
        is_recent = F.lit(True) if since is None else F.col("click_ts") >= since

        def fetch_new_clicks(os: int) -> DataFrame:
            table = f"{PLATFORM_NAMES[os]}_click_log"
            if os in high_water_marks:
                return self.database.read(
                    table, first_id=high_water_marks[os] - _OVERLAP_IDS + 1
                )
            # Use the first recent ID as the lower bound, so only recent clicks are partitioned across connections.
            (first_id,) = (
                self.database.read(table)
                .filter(is_recent)
                .agg(F.min("click_id"))
                .first()
            )
            return self.database.read(table, first_id).filter(is_recent)

        if not self.clicks.has_batch(batch_id):
            new_clicks = stage(
                unify_clicks(*map(fetch_new_clicks, PLATFORM_NAMES)), "new-clicks"
            )
            self.clicks.update(new_clicks, batch_id, expired=~is_recent)
            # A failure here is safe: the next batch just refetches the same clicks.
            self.marks.update(_get_max_click_ids(new_clicks), batch_id)
        # Duplicates do not affect the latest click per key, so there is no need to deduplicate first.
        return self.clicks.versions(before=batch_id + 1)


def _get_max_click_ids(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("os").agg(F.max("click_id").alias("click_id"))
