"""Structured Streaming jobs over the transaction message feed.

The feed delivers records with the columns of a Kafka source (key, value,
topic, partition, offset, timestamp, timestampType).  Any streaming DataFrame
with those columns works: Kafka in production, files in tests.  With Kafka,
set the source's `minPartitions` above the topic's partition count so that a
busy topic partition is read by several tasks rather than one.
"""
