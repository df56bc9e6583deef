"""Change codes kept current while visit rows arrive as a stream, late rows included.

The visits of a carriage are keyed state of the stream, in pieces of a month.
A new visit is put in its place, and only it and the visits before and
after it are coded again: a late row costs three codes, however long the
carriage's history is.  Each batch adds its fresh codes to a result table; the
newest code of a visit counts.  Visit numbers shift with every late row, so
they are given when the result is read.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from wheelyard.config import GROUPS
from wheelyard.operators.changes import SERIALS, action_columns, slot_rows
from wheelyard.operators.visits import number_visits
from wheelyard.streaming.state import read_parts, write_part

CODES = ("order_number", "carriage_code", "visit_no", "slot", "serial", "action")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_UNDATED = -(2 ** 31)
_PLACED = "order_number long, carriage_code long, day int, serials array<string>, before array<string>, after array<string>"


class VisitPlaces(StatefulProcessor):
    """Puts new visits into the history of their carriage and returns every visit whose neighbours changed.

    A visit is held as [day, order number, serials]; pieces hold about a month
    of dated visits, or 4096 load numbers of undated ones, which come first.
    A history of up to ``SHORT`` visits is held in one value, which is read and
    written once for each batch; a longer one has a value for each piece.
    """

    SHORT = 200

    def init(self, handle) -> None:
        self.known = handle.getValueState("history", "pieces array<long>, visits string")
        self.visits = handle.getMapState("visits", "piece long", "visits string")

    @staticmethod
    def piece(visit: list) -> int:
        return visit[0] // 31 if visit[0] != _UNDATED else (visit[1] >> 12) - 2 ** 60

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        stored, short = self.known.get() or ([], "[]")
        pieces, stored = list(stored), set(stored)
        held: dict[int, list] = {}
        for visit in json.loads(short or "[]"):
            held.setdefault(self.piece(visit), []).append(visit)

        def visits_of(piece: int) -> list:
            if piece not in held:
                held[piece] = json.loads(self.visits.getValue((piece,))[0]) if piece in stored else []
            return held[piece]

        new = sorted([_UNDATED if r["day"] is None else r["day"], r["order_number"], list(r["serials"])] for r in rows)
        for visit in new:
            piece = self.piece(visit)
            insort(visits_of(piece), visit)
            at = bisect_left(pieces, piece)
            if at == len(pieces) or pieces[at] != piece:
                pieces.insert(at, piece)
        changed = {self.piece(v) for v in new}

        def beside(visit: list, step: int) -> list | None:
            """The visit before (-1) or after (1) another one."""
            piece = self.piece(visit)
            at = bisect_left(visits_of(piece), visit) + step
            if 0 <= at < len(visits_of(piece)):
                return visits_of(piece)[at]
            at = bisect_left(pieces, piece) + step
            return visits_of(pieces[at])[-1 if step < 0 else 0] if 0 <= at < len(pieces) else None

        touched = {v[1]: v for visit in new for v in (beside(visit, -1), visit, beside(visit, 1)) if v}
        for visit in touched.values():
            before, after = beside(visit, -1), beside(visit, 1)
            yield Row(order_number=visit[1], carriage_code=key[0], day=None if visit[0] == _UNDATED else visit[0], serials=visit[2],
                      before=before and before[2], after=after and after[2])
        if short is not None and sum(map(len, held.values())) <= self.SHORT:
            self.known.update((pieces, json.dumps([visit for piece in pieces for visit in held[piece]])))
            return
        for piece in changed if short is None else pieces:
            self.visits.updateValue((piece,), (json.dumps(held[piece]),))
        self.known.update((pieces, None))

    def close(self) -> None:
        pass


def _coded(placed: DataFrame) -> DataFrame:
    """Change codes of visits that come with the serials of their neighbours (their own at the ends)."""
    at, sets = 0, []
    for group, slots in GROUPS.items():
        for name, other in (("p", "before"), ("n", "after")):
            sets.append(F.array_compact(F.slice(F.coalesce(other, "serials"), at + 1, len(slots))).alias(f"{name}_{group}"))
        at += len(slots)
    framed = placed.select("order_number", "carriage_code", F.date_from_unix_date("day").alias("repair_date_iso"),
                           *[F.col("serials")[i].alias(s) for i, s in enumerate(SERIALS)], *sets)
    return framed.select("order_number", "carriage_code", "repair_date_iso", *SERIALS, *action_columns())


def current_codes(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row for each visit and slot that has arrived, with its visit number and change code."""
    codes = read_parts(spark, state_dir, "codes")
    columns = [c for c in codes.columns if c not in ("batch", "order_number")]
    newest = codes.groupBy("order_number").agg(F.max_by(F.struct(*columns), "batch").alias("v")).select("order_number", "v.*")
    return number_visits(newest).select("order_number", "carriage_code", "visit_no", slot_rows(newest, ["action"])).select(*CODES)


def start_visit_change_stream(spark: SparkSession, source_dir: str, schema: T.StructType, state_dir: str,
                              checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True):
    """Start the stream over Parquet visit files in ``source_dir``; returns the StreamingQuery.

    Keyed state needs Spark's RocksDB state store; its files lie in ``checkpoint_dir``.
    """
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir).select(
        "carriage_code", "order_number", F.unix_date("repair_date_iso").alias("day"), F.array(*SERIALS).alias("serials"))
    placed = rows.groupBy("carriage_code").transformWithState(VisitPlaces(), _PLACED, "Update", "None")
    writer = (_coded(placed).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda codes, batch: write_part(codes, state_dir, "codes", batch)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, usual)
