"""The options with which the topic is read and written, checked without a broker."""

from __future__ import annotations

from unittest.mock import MagicMock

from pyspark.sql import DataFrame, DataFrameWriter

from cartlens.sources.sinks import publish_to_kafka
from cartlens.sources.topic import subscribe


def test_subscribe_passes_its_options():
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.option.return_value = reader
    stream = subscribe(session, "a:9092,b:9092", options={"maxOffsetsPerTrigger": "50000"})
    session.readStream.format.assert_called_once_with("kafka")
    assert dict(call.args for call in reader.option.call_args_list) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "clickstream",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50000",
    }
    assert stream is reader.load.return_value


def test_publish_sends_values_without_keys_in_batches(spark, monkeypatch):
    sent, options = [], {}

    def option(self, key, value):
        options[key] = value
        return self

    monkeypatch.setattr(DataFrameWriter, "option", option)
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: options.update(format=name) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: sent.append(self._df))
    messages = spark.createDataFrame([(1, '{"event_type":"view"}')], "log_line long, value string")
    publish_to_kafka(messages, "a:9092")
    assert options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:9092",
        "topic": "clickstream",
        "kafka.batch.size": "65536",
        "kafka.linger.ms": "5",
        "kafka.compression.type": "gzip",
    }
    (rows,) = sent
    assert isinstance(rows, DataFrame) and rows.dtypes == [("value", "binary")]
    assert bytes(rows.first().value) == b'{"event_type":"view"}'
