"""Streaming curation: pairs formed as line rows arrive, in any order.

A line row is tagged with its corpus and side by a join with the static
manifest (broadcast: one row per corpus file).  Lines are then grouped by
corpus and bucket of line numbers in ``applyInPandasWithState``: the first
line of a pair waits in state; when its partner arrives the complete pair is
emitted once and leaves the state, so state holds only lines still waiting
for their partner.

Each micro-batch of complete pairs goes through ``foreachBatch`` into a
table folder named by the batch id, written with overwrite.  A batch that
is replayed after a restart (same id, same rows, as the checkpoint
guarantees) replaces its own folder, so nothing is counted twice; results
read the folders back and drop repeated pair keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bitext.session import broadcast_bounded
from bitext.sources import corpora

PAIR_KEY = ("dataset_id", "index")
PAIR_COLUMNS = ("dataset_id", "index", "path", "src_file", "tgt_file", "text1", "text2",
                "expected_lang1", "expected_lang2")
PAIR_SCHEMA = (
    "dataset_id string, index long, path string, src_file string, tgt_file string, "
    "text1 string, text2 string, expected_lang1 string, expected_lang2 string"
)
# Lines still waiting for their partner, per bucket, with the corpus lineage.
WAITING_SCHEMA = (
    "waiting array<struct<side:int,index:bigint,line:string>>, path string, src_file string, tgt_file string, "
    "lang1 string, lang2 string"
)
LINE_SCHEMA = "file_path string, line_no long, line string"
# Line numbers per stateful group: a pair's two lines always share a bucket.
BUCKET_LINES = 4096


def _match_bucket(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pair the lines of one bucket: new rows plus the lines waiting in state.
    Complete pairs are emitted; unmatched lines go back into state (or the
    state is removed when none is left)."""
    dataset_id = key[0]
    new = pd.concat(list(batches), ignore_index=True)
    lineage = None
    parts = [new[["side", "index", "line"]]] if len(new) else []
    if state.exists:
        waiting, *lineage = state.get
        parts.insert(0, pd.DataFrame([tuple(w) for w in waiting], columns=["side", "index", "line"]))
    if len(new):
        first = new.iloc[0]
        lineage = [first["path"], first["src_file"], first["tgt_file"], first["src_lang"], first["tgt_lang"]]
    rows = pd.concat(parts, ignore_index=True).drop_duplicates(["side", "index"])
    src = rows[rows["side"] == 1][["index", "line"]]
    tgt = rows[rows["side"] == 2][["index", "line"]]
    matched = src.merge(tgt, on="index", suffixes=("1", "2"))
    rest = rows[~rows["index"].isin(matched["index"])]
    if len(rest):
        waiting = [(int(r.side), int(r.index), r.line) for r in rest.itertuples(index=False)]
        state.update((waiting, *lineage))
    else:
        state.remove()
    if len(matched):
        path, src_file, tgt_file, lang1, lang2 = lineage
        yield pd.DataFrame({
            "dataset_id": dataset_id, "index": matched["index"].astype("int64"), "path": path,
            "src_file": src_file, "tgt_file": tgt_file, "text1": matched["line1"], "text2": matched["line2"],
            "expected_lang1": lang1, "expected_lang2": lang2,
        })[list(PAIR_COLUMNS)]


def complete_pairs(lines: DataFrame, manifest: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """A streaming DataFrame of raw pairs, each emitted once, when the
    second of its two lines has arrived.

    Lines are grouped by corpus and bucket of ``bucket_lines`` line numbers,
    so the Python matcher works on whole batches of a bucket at once
    (a vectorised merge) instead of one call per pair."""
    files = broadcast_bounded(corpora.corpus_files(manifest))
    tagged = lines.join(files, "file_path").select(
        "dataset_id", F.col("line_no").alias("index"), "side", "line", "path", "src_file", "tgt_file",
        "src_lang", "tgt_lang", F.floor(F.col("line_no") / F.lit(bucket_lines)).alias("bucket"),
    )
    return tagged.groupBy("dataset_id", "bucket").applyInPandasWithState(
        _match_bucket, PAIR_SCHEMA, WAITING_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Line rows (``file_path, line_no, line``) arriving as Parquet files
    under ``path``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select("file_path", "line_no", "line")


def run_to_end(stream: DataFrame, sink, checkpoint: str) -> None:
    """Process everything available now through ``sink(batch_df, batch_id)``,
    then stop.  Rerunning with the same checkpoint resumes after the last
    committed batch."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folder_writer(folder: str, transform):
    """A ``foreachBatch`` sink writing ``transform(batch)`` to
    ``folder/batch=<id>``, replacing that batch's earlier output."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return sink


def read_batches(spark: SparkSession, folder: str, schema: str, key=PAIR_KEY) -> DataFrame:
    """Every batch folder's rows, one per key; all rows without a ``key``."""
    try:
        rows = spark.read.schema(schema).parquet(folder)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
    return rows.dropDuplicates(list(key)) if key else rows
