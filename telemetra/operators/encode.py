"""Outbound messages: results rendered as ``topic, payload`` text.

Topic templates (``<owner>`` is the publishing job's id):

- window statistic: ``sensors-<owner>-analytics-<source>_<SENSOR>_<stat>-<type>``
- presence flag:    ``sensors-<owner>-analytics-<source>_PRESENCE_state-presence``
- CO2 echo:         ``sensors-<owner>-analytics-<source>_SCD41_latest-co2``
- rolling mean:     ``sensors-<source>-BH1750_avg-illumination``
- actuator command: ``actuators-<source>-co2_threshold-crossed``

Numbers are written with two decimals (see ``two_decimals``).  Messages carry
no time, so identical rows are legitimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.text import two_decimals
from telemetra.functions.topics import data_type_of, sensor_of, source_of

DEFAULT_OWNER = "s2309981"


def _analytics_prefix(owner: str):
    return F.lit(f"sensors-{owner}-analytics-")


def encode_stats_messages(stats_long: DataFrame, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Unpivoted window statistics (``topic, stat, value``) to messages."""
    t = F.col("topic")
    topic = F.concat(_analytics_prefix(owner), source_of(t), F.lit("_"), sensor_of(t), F.lit("_"),
                     F.col("stat"), F.lit("-"), data_type_of(t))
    return stats_long.select(topic.alias("topic"), two_decimals(F.col("value")).alias("payload"))


def encode_presence_messages(presence: DataFrame, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Two messages per CO2 reading: the presence flag (1/0) and the CO2 value itself."""
    src = F.col("source_id")
    flag = F.struct(F.concat(_analytics_prefix(owner), src, F.lit("_PRESENCE_state-presence")).alias("topic"),
                    F.when(F.col("occupied"), "1").otherwise("0").alias("payload"))
    echo = F.struct(F.concat(_analytics_prefix(owner), src, F.lit("_SCD41_latest-co2")).alias("topic"),
                    two_decimals(F.col("value")).alias("payload"))
    return presence.select(F.inline(F.array(flag, echo)))


def encode_rolling_messages(means: DataFrame) -> DataFrame:
    """Rolling light means to ``sensors-<source>-BH1750_avg-illumination`` messages."""
    topic = F.concat(F.lit("sensors-"), source_of(F.col("topic")), F.lit("-BH1750_avg-illumination"))
    return means.select(topic.alias("topic"), two_decimals(F.col("avg")).alias("payload"))


def encode_command_messages(commands: DataFrame) -> DataFrame:
    """CO2 commands to ``actuators-<source>-co2_threshold-crossed`` messages."""
    topic = F.concat(F.lit("actuators-"), source_of(F.col("topic")), F.lit("-co2_threshold-crossed"))
    return commands.select(topic.alias("topic"), F.col("command").alias("payload"))


def encode_control_messages(means: DataFrame, commands: DataFrame) -> DataFrame:
    return merge_outputs(encode_rolling_messages(means), encode_command_messages(commands))


def merge_outputs(*messages: DataFrame) -> DataFrame:
    """Multiset union of message feeds (duplicates kept, no order promised)."""
    out = messages[0]
    for m in messages[1:]:
        out = out.unionByName(m)
    return out
