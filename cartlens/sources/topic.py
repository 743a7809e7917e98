"""The clickstream topic: reading its records and parsing their JSON payloads.

Records have the Kafka source's shape (key, value, topic, partition, offset,
timestamp, timestampType) whether they come from a broker or from a dump of
the topic in Parquet, so the same parse serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.config import MESSAGE_FIELDS, TOPIC
from cartlens.functions.money import price_float
from cartlens.functions.time import parse_event_time
from cartlens.schemas import PAYLOAD, TOPIC_RECORD

# JSON as its standard has it: no single quotes and no bare NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dump of topic records, read as a batch table."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def stream_topic_dump(
    spark: SparkSession,
    folder: str,
    *,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records arriving as Parquet files in ``folder``, as a stream.

    Each new file is new data; ``glob`` restricts which file names count.
    """
    reader = spark.readStream.schema(TOPIC_RECORD).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = TOPIC,
    *,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the topic on a Kafka cluster from ``starting_offsets``, as a stream.

    Needs the ``spark-sql-kafka-0-10`` package on the classpath. Extra
    ``options`` (``maxOffsetsPerTrigger``, ``minPartitions`` ...) pass through.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def decode_payload(records: DataFrame) -> DataFrame:
    """Keep the message coordinates and the payload as UTF-8 text."""
    return records.select(
        "partition",
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("raw"),
    )


def parse_messages(records: DataFrame) -> DataFrame:
    """One row per message: the seven payload fields, ``event_ts`` and ``price_value``.

    The payload is parsed once with the fixed seven-field schema; other keys
    are ignored. When the value is null, not JSON, cut short or not an
    object, all seven fields are null. ``parsed`` tells an object that parsed
    apart from one that did not, for the quarantine.

    Spark's parser stops after the first value, so text behind an object would
    pass. Here the object is the first item of an array, and its second and last
    item holds the value's own hash: any text between them is an item more, an
    error, or ends the array before the hash. The fields come out of a generator,
    which keeps later filters from repeating the parse.
    """
    mark = F.xxhash64("raw").cast("string")
    listed = F.concat(F.lit("["), F.col("raw"), F.lit(f',{{"{PAYLOAD[0].name}":"'), mark, F.lit('"}]'))
    items = F.from_json(listed, T.ArrayType(PAYLOAD), STRICT_JSON)
    decoded = decode_payload(records).withColumn("items", items)
    closed = (F.size("items") == 2) & (F.get("items", F.lit(1))[PAYLOAD[0].name] == mark)
    alone = F.when(closed, F.slice("items", 1, 1))
    parsed = F.coalesce(closed & F.get("items", F.lit(0)).isNotNull(), F.lit(False))
    return (
        decoded.select(
            "partition", "offset", "timestamp", "raw", parsed.alias("parsed"), F.inline_outer(alone)
        )
        .withColumn("event_ts", parse_event_time("event_time"))
        .withColumn("price_value", price_float("price"))
    )


PARSED_COLUMNS = (
    "partition",
    "offset",
    *MESSAGE_FIELDS,
    "event_ts",
    "price_value",
)
