"""What changes over the landings: states of charts, and what high-water marks and comparisons without NULLs would miss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.operators.dimension import changed
from usagemart.plans.dimensions import MUTABLE_DIMENSIONS, SOURCE_COLUMNS
from usagemart.sources.schemas import EXTRACT_TABLES
from usagemart.sources.tables import Sources

CHART_STATE = ["slice_name", "description", "viz_type", "datasource_id", "datasource_type", "changed_by_fk"]


def unbroken_states(extracts: DataFrame, key: str, state: list[str]) -> DataFrame:
    """One row per ``key`` and unbroken series of extracts with equal ``state``: version, valid_from, valid_to.

    A series ends where the state changes or an extract lacks the key.
    ``valid_to`` is the next extract's date, NULL while the state still holds,
    so the rows valid on an extract's date are exactly that extract's rows.
    """
    dates = extracts.select("extract_date").distinct()
    calendar = Window.orderBy("extract_date")  # one row per extract
    dates = dates.select("extract_date", F.lag("extract_date").over(calendar).alias("_previous"), F.lead("extract_date").over(calendar).alias("_next"))
    rows = extracts.select(key, "extract_date", F.struct(*state).alias("_state")).distinct().join(F.broadcast(dates), "extract_date")
    of_key = Window.partitionBy(key).orderBy("extract_date")
    goes_on = (F.lag("extract_date").over(of_key) == F.col("_previous")) & F.lag("_state").over(of_key).eqNullSafe(F.col("_state"))
    series = rows.withColumn("_starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn("version", F.sum("_starts").over(of_key).cast("int"))
    return series.groupBy(key, "version").agg(
        F.min("extract_date").alias("valid_from"), F.max_by("_next", "extract_date").alias("valid_to"), F.first("_state").alias("_state")).select(
        key, "version", "valid_from", "valid_to", "_state.*")


def as_of(history: DataFrame, day) -> DataFrame:
    """The rows of ``unbroken_states`` that were valid on ``day``."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))


def chart_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state a chart has had, with validity dates."""
    return unbroken_states(Sources(spark, source_dir).charts, "id", CHART_STATE).withColumnRenamed("id", "chart_id")


def mark_losses(rows: DataFrame) -> DataFrame:
    """For each batch of ``rows`` (batch_date, id): what loading only ids above the greatest stored one would lose or repeat.

    Each id is compared with its own earlier batches only; the running mark is
    taken over one row per batch.
    """
    seen = rows.where("id is not null").distinct().withColumn("first", F.min("batch_date").over(Window.partitionBy("id")))
    batches = seen.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("ids"), F.count(F.when(F.col("first") == F.col("batch_date"), 1)).alias("new_ids"), F.max("id").alias("_top"))
    earlier = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)  # one row per batch
    batches = batches.withColumn("key_mark", F.max("_top").over(earlier))
    below = seen.where("first = batch_date").join(batches.select("batch_date", "key_mark"), "batch_date").where("id <= key_mark").groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("lost_ids"))
    return batches.join(below, "batch_date", "left").select(
        "batch_date", "ids", "new_ids", "key_mark", F.coalesce("lost_ids", F.lit(0)).cast("long").alias("lost_ids"), (F.col("ids") - F.col("new_ids")).alias("repeated_ids"))


def high_water_mark_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table and batch: new ids that a key mark would never load, and stored ids that a time mark would load again."""
    src = Sources(spark, source_dir)
    batches = {name: src.raw(name).select(F.col("extract_date").alias("batch_date"), "id") for name in EXTRACT_TABLES}
    batches["bi_query_log"] = src.query_log.select(F.to_date("extracted_at").alias("batch_date"), "id")
    return reduce(DataFrame.unionByName, [mark_losses(rows).select(F.lit(name).alias("table_name"), "*") for name, rows in batches.items()])


#: Tracked values that the older comparison reads as '' where the stored one is NULL.
BLANKED = {"chart_description", "dataset_name", "dataset_schema"}


def unnoticed_changes(members: DataFrame, tracked: list[str]) -> DataFrame:
    """Changes between consecutive extracts that a comparison without NULLs doesn't see.

    ``members`` has ``id``, ``extract_date`` and the ``tracked`` values.  A row
    is returned where values differ, NULLs included, but no two of them do when
    a pair with a NULL counts as equal (for ``BLANKED`` ones a NULL that becomes
    text is seen).
    """
    dates = members.select("extract_date").distinct()
    calendar = Window.orderBy("extract_date")  # one row per extract
    previous = F.broadcast(dates.select("extract_date", F.lag("extract_date").over(calendar).alias("_previous")))
    of_id = Window.partitionBy("id").orderBy("extract_date")
    rows = members.distinct().withColumns({"_at": F.lag("extract_date").over(of_id), "_old": F.lag(F.struct(*tracked)).over(of_id)})
    pairs = rows.join(previous, "extract_date").where("_at = _previous")
    old, new = lambda names: [F.col(f"_old.{name}") for name in names], lambda names: [F.col(name) for name in names]
    blanked, plain = [name for name in tracked if name in BLANKED], [name for name in tracked if name not in BLANKED]
    noticed = changed(old(plain), new(plain), null_safe=False) | changed(old(blanked), new(blanked), blank_nulls=True)
    names = F.concat_ws(", ", *[F.when(changed(old([name]), new([name])), F.lit(name)) for name in sorted(tracked)])
    return pairs.where(changed(old(tracked), new(tracked)) & ~noticed).select("extract_date", "id", names.alias("changed_values"))


def dimension_values(src: Sources, name: str) -> DataFrame:
    """What a dimension tracks, for every extract of its source table: id, extract_date and the tracked values."""
    table, members, nk, _, tracked, _ = MUTABLE_DIMENSIONS[name]
    rows = src.raw(table).select(*SOURCE_COLUMNS[name], "extract_date")
    # the member's id carries the date through the derivation
    dated = members(rows.withColumn("id", F.struct("id", "extract_date")))
    return dated.select(f"{nk}.id", f"{nk}.extract_date", *tracked)


def overlooked_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members whose change between two extracts goes unnoticed where NULLs aren't compared.

    Dimensions taken over from a warehouse with that rule need these members corrected.
    """
    src = Sources(spark, source_dir)
    return reduce(DataFrame.unionByName, [
        unnoticed_changes(dimension_values(src, name), entry[4]).select(F.lit(entry[0]).alias("table_name"), "*") for name, entry in MUTABLE_DIMENSIONS.items()])
