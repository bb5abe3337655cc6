"""The catalog's twenty most used tags, kept current while landed records stream in.

Records may arrive in any order.  A dataset's tags come from its first record
by (page_no, pos), so when an earlier copy of a dataset arrives after a later
one, the later copy's tags are retracted and the earlier one's added.  State:
the winning record per dataset id and the count per tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.constants import DEFAULT_BASE_URL, DEFAULT_JURISDICTION
from catalogflow.functions.text import clean_tag_pieces, na_to_null
from catalogflow.operators import records as rec
from catalogflow.operators.ordering import top_k
from catalogflow.streaming.sources import run_available, table_stream
from catalogflow.streaming.state import KeyedLog

NULL_ID_KEY = "\u0000null"
WINNER_SCHEMA = "id_key string, page_no int, pos int, tags string"
COUNT_SCHEMA = "tag string, frequency bigint"


def _candidates(batch: DataFrame, jurisdiction: str, base_url: str) -> DataFrame:
    matched = rec.jurisdiction_filter(batch, jurisdiction)
    flat = rec.flatten_landed(matched, base_url).select("page_no", "pos", "dataset_id", "tags", "title",
                                                        "organization", "sector", "formats", "num_resources",
                                                        "metadata_created", "metadata_modified",
                                                        "description", "source_url")
    cleaned = rec.cleaned(flat)
    keyed = cleaned.withColumn("id_key", F.coalesce(F.col("dataset_id"), F.lit(NULL_ID_KEY)))
    return rec.keep_first(keyed, ["page_no", "pos"], id_col="id_key").select("id_key", "page_no", "pos", "tags")


def _tag_deltas(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(F.explode(clean_tag_pieces(na_to_null(F.col("tags")))).alias("tag")).groupBy("tag").agg(
        (F.count(F.lit(1)) * F.lit(sign)).alias("delta")
    )


def maintain(landed_stream: DataFrame, state_dir: str, jurisdiction: str = DEFAULT_JURISDICTION,
             base_url: str = DEFAULT_BASE_URL) -> KeyedLog:
    winners = KeyedLog(f"{state_dir}/winners", ["id_key"], WINNER_SCHEMA)
    counts = KeyedLog(f"{state_dir}/tag_counts", ["tag"], COUNT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cand = _candidates(batch, jurisdiction, base_url)
        old = winners.read(spark, before_batch=batch_id)
        o = old.select("id_key", F.col("page_no").alias("o_page"), F.col("pos").alias("o_pos"),
                       F.col("tags").alias("o_tags"))
        j = cand.join(o, "id_key", "left")
        better = F.col("o_page").isNull() | (
            F.struct("page_no", "pos") < F.struct(F.col("o_page"), F.col("o_pos"))
        )
        changed = j.where(better).persist()
        deltas = _tag_deltas(changed.select("tags"), 1).unionByName(
            _tag_deltas(changed.where(F.col("o_page").isNotNull()).select(F.col("o_tags").alias("tags")), -1)
        ).groupBy("tag").agg(F.sum("delta").alias("delta"))
        current = counts.read(spark, before_batch=batch_id)
        updated = deltas.join(current, "tag", "left").select(
            "tag", (F.coalesce(F.col("frequency"), F.lit(0)) + F.col("delta")).cast("bigint").alias("frequency")
        )
        counts.write(updated, batch_id)
        winners.write(changed.select("id_key", "page_no", "pos", "tags"), batch_id)
        changed.unpersist()

    run_available(landed_stream, handle, f"{state_dir}/checkpoint")
    return counts


def ranked(counts: DataFrame, k: int = 20) -> DataFrame:
    return top_k(counts.where(F.col("frequency") > 0), k, "frequency", "tag").select("rank", "tag", "frequency")


def streaming_top_tags(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the landed records table and return the final top twenty tags."""
    from catalogflow.session import new_run_dir

    state = state_dir or new_run_dir(spark, "top_tags")
    return ranked(maintain(table_stream(spark, tables_dir, "landed_records"), state).read(spark))
