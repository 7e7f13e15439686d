"""A common interface to the input sources of a refresh."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources import schemas
from tillhouse.sources.csv_feeds import CsvFeed, read_evolving_feed
from tillhouse.sources.files import FILE_STREAM_OPTIONS
from tillhouse.sources.tables import BatchedStream
from tillhouse.sources.topics import read_topic


class Feeds(Protocol):
    """Implemented by `LandingFeeds` for live input and by `Archive` for input that is already in Parquet."""

    def stream(self, feed: str) -> DataFrame | BatchedStream:
        """Stream the rows of a CSV feed or the message envelopes of a topic."""

    def exports(self, collection: str) -> DataFrame:
        """Read every full snapshot of a document collection as `doc_id`, `snapshot_at` and `doc_json`."""


class LandingFeeds:
    """Reads the raw input that source systems deliver to a landing folder.

    - `<landing>/<feed>/` holds the CSV files of each point-of-sale feed. Each file's header defines its columns.
    - `<landing>/<collection>/export=20240805T030000Z/` holds one full snapshot as JSON Lines. It must appear atomically.
    - Topics are read from the broker or, without one, from Parquet files of envelopes in `<landing>/<topic>/`.

    The settings configure the broker and can override any feed's subfolder.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: object,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = spark
        self.landing = landing
        self.settings = settings

    def folder(self, feed: str) -> str:
        return f"{self.landing}/{self.settings.folders.get(feed, feed)}"

    def stream(self, feed: str) -> DataFrame | BatchedStream:
        if feed in schemas.CSV_COLUMNS:
            csv_feed = CsvFeed(
                feed,
                self.folder(feed),
                schemas.CSV_COLUMNS[feed],
                self.settings.line_breaks,
            )
            return read_evolving_feed(self.spark, csv_feed)
        if self.settings.broker:
            return read_topic(self.spark, self.settings.broker, feed)
        reader = self.spark.readStream.schema(
            schemas.to_ddl(schemas.ENVELOPE_FIELDS)
        ).options(**FILE_STREAM_OPTIONS)
        return reader.parquet(self.folder(feed))

    def exports(self, collection: str) -> DataFrame:
        lines_df = self.spark.read.schema("value string, export string").text(
            self.folder(collection)
        )
        snapshot_at = F.try_to_timestamp("export", F.lit("yyyyMMdd'T'HHmmssX"))
        folder_name_error = F.raise_error(
            F.concat_ws(
                " ", F.lit("an export folder is not named for its time:"), "export"
            )
        )
        # The database exports `_id` as a string or as {"$oid": ...}. A truncated line falls back to its hash.
        doc_id = F.coalesce(
            F.get_json_object("value", "$._id['$oid']"),
            F.get_json_object("value", "$._id"),
            F.sha2("value", 256),
        )
        return lines_df.filter(F.trim("value") != "").select(
            doc_id.alias("doc_id"),
            F.coalesce(snapshot_at, folder_name_error).alias("snapshot_at"),
            F.col("value").alias("doc_json"),
        )
