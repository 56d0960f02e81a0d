"""One normaliser for every vendor layout.

A record table (as a Kafka read yields it: ``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``) holds several feeds, one per
topic. Each feed has a :class:`Layout`: its field delimiter, an ordered list
of acceptance rules (the first one that fails names the reject reason) and
the typed columns of an accepted line.

:func:`parse` turns a record table and a set of layouts into one DataFrame
with a ``reason`` column (null for accepted lines) in a single scan:

1. the JSON envelope is parsed once, behind a generator so that no filter
   or column can copy ``from_json`` into several places of the plan;
2. the message is split on the layout's delimiter (Java ``split``
   semantics), and layout intermediates (parsed times, sub-splits) are
   computed once;
3. reasons and output columns are chosen per row by topic.

Every line is either accepted or has a reason, so no bad line fails a job
or vanishes: :func:`accepted` and :func:`rejected` split the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgestat.functions.text import field as get_field
from edgestat.functions.text import split_fields

ENVELOPE = T.StructType(
    [
        T.StructField("message", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("serverip", T.StringType()),
    ]
)

# Columns every parsed table keeps from its record.
RECORD_KEYS = ("topic", "partition", "offset")
PIPE = r"\|"
QUOTE = '"'

BAD_ENVELOPE = "bad_envelope"
UNKNOWN_TOPIC = "unknown_topic"
BAD_DURATION = "bad_duration"

# Columns of the record and its envelope that a parsed table can carry.
CARRIED = ("arrival", "value", "tags", "env_serverip")
ENDPOINTS = ("reqstarttime", "reqendtime", "starttime", "endtime")


class Line:
    """What a layout sees of one line: fields, envelope and intermediates."""

    def __init__(self, prefix: str):
        self._prefix = prefix

    @property
    def fields(self) -> Column:
        return F.col("fields")

    def f(self, i: int) -> Column:
        return get_field(self.fields, i)

    @property
    def n(self) -> Column:
        return F.size(self.fields)

    @property
    def message(self) -> Column:
        return F.col("message")

    @property
    def tags(self) -> Column:
        return F.col("tags")

    @property
    def serverip(self) -> Column:
        return F.col("serverip")

    def v(self, name: str) -> Column:
        """An intermediate computed by the layout's ``prepare`` step."""
        return F.col(f"{self._prefix}__{name}")


@dataclass(frozen=True)
class Layout:
    """A feed's layout.

    ``rules(line)`` returns ``(reason, ok)`` pairs in order; a line is
    accepted when every ``ok`` is true (a null ``ok`` counts as a failure).
    ``columns(line)`` returns the typed output columns of accepted lines, in
    the order of ``schema``. ``prepare(line)`` returns intermediates that
    rules and columns read through ``line.v(name)``.
    """

    name: str
    topic: str
    delimiter: str
    schema: T.StructType
    rules: Callable[[Line], Sequence[tuple[str, Column]]]
    columns: Callable[[Line], dict[str, Column]]
    prepare: Callable[[Line], dict[str, Column]] = field(default=lambda line: {})

    def with_topic(self, topic: str) -> Layout:
        return Layout(self.name, topic, self.delimiter, self.schema, self.rules, self.columns, self.prepare)


def barrier(df: DataFrame) -> DataFrame:
    """Materialise the current columns as generator output, so filters above
    cannot be pushed below and duplicate the expressions that built them."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _with_envelope(records: DataFrame) -> DataFrame:
    """``records`` with the shipper's envelope as ``env``, null unless ``value`` is one JSON object.

    Inside brackets, text after the object is an error instead of being ignored.
    Spark reads any value as text, so where a ``message`` may not be a string, its type is looked up.
    Behind generators each value is parsed once, not once per use of the result.
    """
    value = F.col("value")
    found = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(ENVELOPE))
    read = records.select("*", F.explode(F.array(found)).alias("found"))
    whole = (F.size("found") == 1) & F.rtrim(value, F.lit(" \t\r\n")).endswith("}")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.message", "variant"))
    string = F.when(value.rlike(r'"message"\s*:\s*[^"\s]'), F.coalesce(kind == "STRING", F.lit(False))).otherwise(True)
    return read.select(*records.columns, F.explode(F.array(F.when(whole & string, F.get("found", 0)))).alias("env"))


def _by_topic(pairs: Iterable[tuple[str, Column]], default: Column | None = None) -> Column:
    expr = None
    for topic, value in pairs:
        cond = F.col("topic") == F.lit(topic)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def _reason(layout: Layout, line: Line) -> Column:
    expr = F.when(F.col("message").isNull(), F.lit(BAD_ENVELOPE))
    for reason, ok in layout.rules(line):
        expr = expr.when(~F.coalesce(ok, F.lit(False)), F.lit(reason))
    return expr


def parse(
    records: DataFrame,
    layouts: Sequence[Layout],
    with_columns: bool = True,
    carry: Sequence[str] = CARRIED,
    columns: Sequence[str] | None = None,
    only: Callable[[Callable[[str], Column]], Column] | None = None,
) -> DataFrame:
    """Parse ``records`` with the layout of each row's topic.

    Returns the record keys, the columns named in ``carry`` (``arrival`` is the
    broker time in epoch ms), ``reason`` and, when ``with_columns``, the
    layouts' output columns (all layouts must then share one schema). Every
    column costs work on every line, so carry the raw ``value`` only where
    rejected lines are wanted, and name in ``columns`` the output columns
    wanted if not all are. Records of topics without a layout get the
    reason ``unknown_topic``; lines whose duration leads to no valid start or
    end get ``bad_duration``.

    ``only`` keeps the lines, accepted or not, that meet a condition. It is
    called with a function that gives an output column by name. The condition is
    checked before times are read and rules applied, so a rare one saves most of the work.
    """
    if with_columns:
        first = layouts[0].schema
        for lay in layouts[1:]:
            if [f.name for f in lay.schema] != [f.name for f in first]:
                raise ValueError(f"layouts {layouts[0].name} and {lay.name} differ in schema")
    staged = _with_envelope(records.select(*RECORD_KEYS, F.unix_millis(F.col("timestamp")).alias("arrival"), "value"))
    staged = staged.select(*RECORD_KEYS, "arrival", "value", "env.message", "env.tags", "env.serverip")
    staged = staged.withColumn(
        "fields", _by_topic((lay.topic, split_fields(F.col("message"), lay.delimiter)) for lay in layouts)
    )
    if only is not None:
        staged = barrier(staged)
    prepared = []
    for lay in layouts:
        line = Line(lay.name)
        for name, expr in lay.prepare(line).items():
            prepared.append(_by_topic([(lay.topic, expr)]).alias(f"{lay.name}__{name}"))
    if prepared:
        staged = staged.select("*", *prepared)

    lines = {lay.name: Line(lay.name) for lay in layouts}
    reason = _by_topic(((lay.topic, _reason(lay, lines[lay.name])) for lay in layouts), F.lit(UNKNOWN_TOPIC))
    built = {lay.name: lay.columns(lines[lay.name]) for lay in layouts}
    column = lambda name: _by_topic((lay.topic, built[lay.name][name]) for lay in layouts)
    if only is not None:
        staged = staged.where(only(column))
    for end in ENDPOINTS:
        there = [(lay.topic, built[lay.name][end].isNull()) for lay in layouts if end in built[lay.name]]
        if there:
            reason = F.coalesce(reason, F.when(_by_topic(there), F.lit(BAD_DURATION)))
    carried = {"arrival": F.col("arrival"), "value": F.col("value"), "tags": F.col("tags"), "env_serverip": F.col("serverip").alias("env_serverip")}
    out = [*RECORD_KEYS, *(carried[c] for c in carry), reason.alias("reason")]
    if with_columns:
        out += [column(f.name).cast(f.dataType).alias(f.name) for f in layouts[0].schema if columns is None or f.name in columns]
    return barrier(staged.select(*out))


def accepted(parsed: DataFrame, schema: T.StructType, keys: bool = True) -> DataFrame:
    """Accepted lines with their typed columns (and the record keys)."""
    cols = ([*RECORD_KEYS] if keys else []) + [f.name for f in schema]
    return parsed.where(F.col("reason").isNull()).select(*cols)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected lines, verbatim, with the first rule they failed."""
    return parsed.where(F.col("reason").isNotNull()).select(*RECORD_KEYS, "value", "reason")


def for_topics(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of the given topics; the filter reaches the Parquet scan."""
    return records.where(F.col("topic").isin(*list(topics)))
