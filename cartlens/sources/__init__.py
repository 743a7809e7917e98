"""Sources and sinks: the event log, the topic, the export folder and its commit log."""
