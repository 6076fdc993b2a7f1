"""Load album documents from JSON Lines files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from playlist_engine.operators.parsing import parse_json
from playlist_engine.plans.catalog.flatten import album_tracks, flatten_albums
from playlist_engine.reporting import log_metrics
from playlist_engine.schemas import ALBUM
from playlist_engine.session import materialize_measured
from playlist_engine.sources.replies import classify_document, is_valid_reply
from playlist_engine.sources.store import ValidationSplit, write_table


def load_album_folder(
    spark: SparkSession, folder: str, quarantine_path: str
) -> ValidationSplit:
    """Return album-track rows from the valid lines in `folder`, along with the quarantined lines.

    Any line that is not a single non-empty JSON object is written to `quarantine_path` with its
    file path, `reason` and raw text. Lines are read as text because the JSON reader would accept
    an array of albums, or an album followed by trailing garbage.
    """
    lines = spark.read.text(folder).select("value", "_metadata.file_path")
    classified = parse_json(lines, "value", ALBUM).withColumn(
        "outcome", classify_document()
    )
    bad_line = F.struct(
        "file_path", F.col("outcome").alias("reason"), F.col("value").alias("line")
    )
    loaded, counts = materialize_measured(
        classified.select("doc", F.when(~is_valid_reply(), bad_line).alias("bad_line")),
        lines_read=F.count("*"),
        lines_kept=F.count_if(F.isnull("bad_line")),
    )
    bad_lines = loaded.filter("bad_line IS NOT NULL").select("bad_line.*")
    albums = loaded.filter("bad_line IS NULL").select("doc.*")
    log_metrics("album files", counts)
    return ValidationSplit(
        album_tracks(flatten_albums(albums)), write_table(bad_lines, quarantine_path)
    )
