"""Kafka topics as streams of message envelopes. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.settings import Broker
from tillhouse.sources import schemas

_ENVELOPE_RENAMES = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}


def connection_options(broker: Broker) -> dict[str, str]:
    """Build the Kafka connection options, using SASL over TLS if credentials are configured."""
    # Provider consoles show addresses as URLs, but the Kafka client expects host:port.
    hosts = (
        address.rpartition("://")[2].strip(" /\n")
        for address in broker.servers.split(",")
    )
    options = {"kafka.bootstrap.servers": ",".join(hosts)}
    if broker.user_variable:
        user = _read_jaas_secret(broker.user_variable)
        password = _read_jaas_secret(broker.password_variable)
        login_module = "org.apache.kafka.common.security.plain.PlainLoginModule"
        options["kafka.security.protocol"] = "SASL_SSL"
        options["kafka.sasl.mechanism"] = "PLAIN"
        options["kafka.sasl.jaas.config"] = (
            f"{login_module} required username={user} password={password};"
        )
    return options


def read_topic(spark: SparkSession, broker: Broker, feed: str) -> DataFrame:
    """Stream the "orders" or "inventory" messages, starting from the earliest offset on the first run."""
    options = connection_options(broker) | {
        "subscribe": broker.topics[feed],
        "startingOffsets": "earliest",
    }
    if broker.max_offsets_per_batch:
        options["maxOffsetsPerTrigger"] = str(broker.max_offsets_per_batch)
    # With more tasks than Kafka partitions, a busy partition's offset range is split across several tasks.
    options["minPartitions"] = str(spark.sparkContext.defaultParallelism)
    return as_envelopes(spark.readStream.format("kafka").options(**options).load())


def as_envelopes(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka columns to match the envelope schema and add the ingestion timestamp."""
    renamed_df = kafka_df.withColumnsRenamed(_ENVELOPE_RENAMES).withColumn(
        "ingested_at", F.current_timestamp()
    )
    return renamed_df.select(*schemas.ENVELOPE_FIELDS)


def _read_jaas_secret(env_var: str | None) -> str:
    """Return the value of an environment variable as a quoted JAAS string."""
    if not env_var or env_var not in os.environ:
        raise LookupError(
            f"the broker's credentials are expected in the environment variable {env_var}"
        )
    return json.dumps(os.environ[env_var].strip(), ensure_ascii=False)
