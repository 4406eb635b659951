"""What follows from the planned times of flights: connections, earliest arrivals and aircraft rotations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroplex.functions.dates import flight_date
from aeroplex.functions.text import is_integer_text, saturated_long
from aeroplex.session import Scratch

DAY = 1440
#: Minutes between two flights for which changing is planned.
LEAST_CHANGE, MOST_CHANGE = 30, 180
#: Flights whose connections one task counts at a time, and a minute that no real time reaches.
AT_ONCE, NEVER = 100_000, 1 << 60
#: Minutes within which a change of flight is looked for at first, and how many times longer each next window is.
FIRST_WINDOW, WIDER = 480, 6


def _minutes(hhmm: str) -> Column:
    """A planned time in minutes after midnight; null unless it is hhmm text from 0 to 2400."""
    n = F.when(F.col(hhmm).rlike(r"^[0-9]{1,4}\z"), F.col(hhmm).try_cast("int"))
    return F.when((n <= 2400) & (n % 100 < 60), F.floor(n / 100) * 60 + n % 100)


def _delay(column: str) -> Column:
    """Minutes of delay, 0 unless they are integer text. Numbers beyond a million years stop there."""
    limit = 10**12
    return F.when(is_integer_text(column), F.greatest(F.lit(-limit), F.least(F.lit(limit), saturated_long(column)))).otherwise(F.lit(0).cast("long"))


def planned_flights(flights: DataFrame, round_trips: bool = False) -> DataFrame:
    """Flights between two airports with a real date and planned times, repeats kept.

    round_trips: flights back to where they started are kept too.

    Adds ``flight_date`` and, in minutes after its midnight, ``leaves`` and ``arrives``;
    a flight that arrives at an earlier time than it leaves does so on the next day.
    """
    between = flights.where("Origin is not null and Dest is not null" if round_trips else "Origin <> Dest")
    timed = between.withColumns({"flight_date": flight_date(), "leaves": _minutes("CRSDepTime"), "arrives": _minutes("CRSArrTime")})
    timed = timed.where("flight_date is not null and leaves is not null and arrives is not null")
    return timed.withColumn("arrives", F.col("arrives") + F.when(F.col("arrives") < F.col("leaves"), DAY).otherwise(0))


def midnight() -> Column:
    """The flight date's midnight in minutes since 1970."""
    return F.datediff("flight_date", F.lit("1970-01-01").cast("date")).cast("long") * DAY


def weights_within(values: np.ndarray, weights: np.ndarray, first: np.ndarray, last: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For each i, the total weight of those among ``values[first[i]:last[i]]`` that are at most ``most[i]``.

    Goes through the bits of the values' ranks, highest first. Values with a 0 there move
    before those with a 1, so each range stays one range, and no pair is ever looked at.
    """
    known = np.unique(values)
    rank, limit = np.searchsorted(known, values), np.searchsorted(known, most, "right")
    found = np.zeros(len(most), "int64")
    for bit in reversed(range(len(known).bit_length())):
        low, over = rank >> bit & 1 == 0, limit >> bit & 1 == 1
        lows, weight = (np.concatenate(([0], np.cumsum(x))) for x in (low, np.where(low, weights, 0)))
        found += np.where(over, weight[last] - weight[first], 0)
        first, last = (np.where(over, lows[-1] + at - lows[at], lows[at]) for at in (first, last))
        order = np.concatenate((np.flatnonzero(low), np.flatnonzero(~low)))
        rank, weights = rank[order], weights[order]
    return found


def _connections(part: pd.DataFrame) -> pd.DataFrame:
    """Connections of each airport at some days, and how many of them were kept.

    All pairs of flights in and out are counted, less those that lead back to where they began.
    """
    ids, names = pd.factorize(part["id"])
    here = pd.factorize(ids * (np.int64(part["day"].max()) - part["day"].min() + 1) + part["day"].to_numpy() - part["day"].min())[0]
    others = pd.factorize(part["other"])[0]
    back = pd.factorize(here * np.int64(len(part)) + others)[0]
    lands, n = part["lands"].to_numpy(), part["n"].to_numpy()
    # Minutes of the day, so that different days share few values; planned ones are moved to 0 or more.
    real, minute = (part[c].to_numpy() - part["day"].to_numpy() * DAY for c in ("real", "planned"))
    minute = minute + MOST_CHANGE
    connections, kept = np.zeros(len(names), "int64"), np.zeros(len(names), "int64")
    for place, sign in ((here, 1), (back, -1)):
        at = place * np.int64(2 * DAY) + minute
        into = np.flatnonzero(lands)[np.argsort(at[lands], kind="stable")]
        out = np.flatnonzero(~lands)
        first, last = np.searchsorted(at[into], at[out] - MOST_CHANGE), np.searchsorted(at[into], at[out] - LEAST_CHANGE, "right")
        out, first, last = (x[last > first] for x in (out, first, last))
        weight = np.concatenate(([0], np.cumsum(n[into])))
        np.add.at(connections, ids[out], sign * n[out] * (weight[last] - weight[first]))
        np.add.at(kept, ids[out], sign * n[out] * weights_within(real[into], n[into], first, last, real[out] - LEAST_CHANGE))
    return pd.DataFrame({"id": names, "connections": connections, "kept": kept})


def missed_connections(flights: DataFrame) -> DataFrame:
    """Planned connections of each airport and those that delays, cancellations and diversions broke.

    A connection is a flight in and one out again, not back to where the first came from,
    planned to leave ``LEAST_CHANGE`` to ``MOST_CHANGE`` minutes after it arrives. It is
    missed if either doesn't take place or less than ``LEAST_CHANGE`` minutes were left.

    Flights alike in all this are counted first. They meet by airport and day of departure.
    There they are put in order and counted, not paired, so the work grows with the
    flights of a hub and not with their square. A task takes about ``AT_ONCE`` flights.
    """
    day = midnight()
    set_aside = F.coalesce(F.col("Cancelled") == "1", F.lit(False))
    lost = set_aside | F.coalesce(F.col("Diverted") == "1", F.lit(False))
    # A flight that doesn't take place arrives after, and leaves before, all others.
    real = lambda planned, delay, void, never: F.when(void, never).otherwise(day + F.col(planned) + _delay(delay))
    alike = planned_flights(flights).select(
        "Origin", "Dest", (day + F.col("leaves")).alias("leaves"), (day + F.col("arrives")).alias("arrives"),
        real("leaves", "DepDelay", set_aside, -NEVER).alias("left"), real("arrives", "ArrDelay", lost, NEVER).alias("landed"))
    alike = alike.groupBy(*alike.columns).agg(F.count("*").alias("n"))

    date = lambda minute: F.floor(minute / DAY)
    side = lambda lands, airport, other, planned, real, on: F.struct(
        F.lit(lands).alias("lands"), F.col(airport).alias("id"), F.col(other).alias("other"), F.col(planned).alias("planned"), F.col(real).alias("real"), on.alias("day"))
    soon, late = date(F.col("arrives") + LEAST_CHANGE), date(F.col("arrives") + MOST_CHANGE)
    into = lambda on: side(True, "Dest", "Origin", "arrives", "landed", on)
    sides = F.array(side(False, "Origin", "Dest", "leaves", "left", date(F.col("leaves"))), into(soon), F.when(late > soon, into(late)))
    met = alike.select("n", F.explode(sides).alias("side")).where("side is not null").select("n", "side.*")
    parts = flights.count() // AT_ONCE + 1
    met = met.withColumn("part", F.pmod(F.xxhash64("id", "day"), F.lit(parts)))
    counts = met.groupBy("part").applyInPandas(_connections, "id string, connections bigint, kept bigint")
    counts = counts.groupBy("id").agg(F.sum("connections").alias("connections"), F.sum("kept").alias("kept")).where("connections > 0")
    missed = F.col("connections") - F.col("kept")
    return counts.select("id", "connections", missed.alias("missed"), (missed / F.col("connections")).alias("share"))


def _arrivals(start: str, hour: int):
    def reached(day: pd.DataFrame) -> pd.DataFrame:
        """Flies on from the airports reached so far until none is reached earlier."""
        codes, ids = pd.factorize(pd.concat([day["src"], day["dst"]]))
        src, dst = codes[: len(day)], codes[len(day) :]
        leaves, arrives = day["leaves"].to_numpy("int64"), day["arrives"].to_numpy("int64")
        never = np.iinfo("int64").max
        arrival, ready = np.full(len(ids), never), np.where(ids == start, 60 * hour, never)
        while True:
            boarded = leaves >= ready[src]
            found = arrival.copy()
            np.minimum.at(found, dst[boarded], arrives[boarded])
            earlier = (found < arrival) & (ids != start)
            if not earlier.any():
                break
            arrival[earlier] = found[earlier]
            ready[earlier] = found[earlier] + LEAST_CHANGE
        known = arrival < never
        return pd.DataFrame({"flight_date": day["flight_date"].iloc[0], "id": ids[known], "arrival": arrival[known]})

    return reached


def earliest_arrivals(flights: DataFrame, scratch: Scratch, start: str | None = None, hour: int = 0) -> DataFrame:
    """How early each airport can be reached from ``start`` on each date, with any number of changes.

    A traveller is at ``start`` from ``hour`` on and elsewhere needs ``LEAST_CHANGE``
    minutes to change. Without a start it is the airport that most flights leave, ties by
    code. Dates stand alone, so flights are shuffled once, by date, and a task searches one
    day's flights at a time.

    Columns: ``flight_date``, ``id`` and ``arrival`` in minutes after the date's midnight.
    """
    timed = planned_flights(flights).select("flight_date", F.col("Origin").alias("src"), F.col("Dest").alias("dst"), "leaves", "arrives")
    legs = scratch.save(timed, "legs")
    if start is None:
        top = legs.groupBy("src").count().orderBy(F.desc("count"), "src").first()
        start = top["src"] if top else ""
    return legs.groupBy("flight_date").applyInPandas(_arrivals(start, hour), "flight_date date, id string, arrival bigint")


def _earliest(asked: DataFrame, legs: DataFrame) -> DataFrame:
    """For each distinct ``src``, ``dst`` and minute ``at``, the earliest ``arrival`` by one flight from then on; none, no row.

    Flights and questions are put in order together. A route has at most one of each for a
    minute, however many flights it has, so none outgrows its task.
    """
    best = legs.groupBy("src", "dst", F.col("leaves").alias("at")).agg(F.min("arrives").alias("arrives"))
    both = best.withColumn("asked", F.lit(False)).unionByName(asked.select("src", "dst", "at", F.lit(None).cast("long").alias("arrives"), F.lit(True).alias("asked")).distinct())
    later = Window.partitionBy("src", "dst").orderBy(F.desc("at"))
    return both.withColumn("arrival", F.min("arrives").over(later)).where("asked and arrival is not null").select("src", "dst", "at", "arrival")


def _by_one_change(trips: DataFrame, legs: DataFrame, window: int) -> DataFrame:
    """For each trip, the earliest ``arrival`` by two flights that leave from ``at`` on and arrive ``until`` then; none, no row.

    ``until`` is at most ``window`` minutes after ``at``. Trips and flights meet by spans of
    that length. A trip looks through the flights out of ``src`` if ``outward``, else
    through those into ``dst``, and only then for the other flight of each.
    """
    span = lambda minute: F.floor(F.col(minute) / window)
    spans = lambda first, last: F.explode(F.sequence(span(first), span(last))).alias("span")
    first = legs.select("src", F.col("dst").alias("via"), F.col("leaves").alias("first_leaves"), (F.col("arrives") + LEAST_CHANGE).alias("ready"), span("leaves").alias("span"))
    second = legs.select(F.col("src").alias("via"), "dst", F.col("leaves").alias("second_leaves"), F.col("arrives").alias("arrival"), span("leaves").alias("span"))
    near = trips.where("until > at").select("src", "dst", "at", "until", "outward", spans("at", "until"))

    out = near.where("outward").join(first, ["src", "span"]).where("first_leaves >= at and ready <= until and via <> dst")
    out = out.groupBy("src", "dst", "at", "until", "via").agg(F.min("ready").alias("ready"))
    out = out.select("*", spans("ready", "until")).join(second, ["via", "dst", "span"]).where("second_leaves >= ready and arrival <= until")
    back = near.where("not outward").join(second, ["dst", "span"]).where("second_leaves >= at and arrival <= until and via <> src")
    back = back.select("src", "dst", "at", "via", "second_leaves", "arrival", spans("at", "second_leaves")).join(first, ["src", "via", "span"]).where("first_leaves >= at and ready <= second_leaves")
    both = out.select("src", "dst", "at", "arrival").unionByName(back.select("src", "dst", "at", "arrival"))
    return both.groupBy("src", "dst", "at").agg(F.min("arrival").alias("arrival"))


def rebookings(flights: DataFrame, scratch: Scratch) -> DataFrame:
    """How soon travellers of each cancelled flight can arrive on later flights, direct or with one change.

    Cancelled flights alike in airports and planned times are one row; ``flights`` counts
    them. A change takes ``LEAST_CHANGE`` minutes at least, and no wait is too long. Changes
    are first looked for within ``FIRST_WINDOW`` minutes. Where nothing arrives by then, a
    window ``WIDER`` times as long follows, until it holds all flights. So busy airports,
    where a way on is soon found, never look through the flights of a year.

    ``new_arrival`` and ``changes`` are null where no later flights lead there.
    """
    day = midnight()
    timed = planned_flights(flights).select(F.col("Origin").alias("src"), F.col("Dest").alias("dst"), (day + F.col("leaves")).alias("leaves"), (day + F.col("arrives")).alias("arrives"), "Cancelled", "Diverted")
    lost = scratch.save(timed.where("Cancelled = '1'").groupBy("src", "dst", "leaves", "arrives").agg(F.count("*").alias("flights")), "cancelled")
    open_ = F.coalesce(F.col("Cancelled") != "1", F.lit(True)) & F.coalesce(F.col("Diverted") != "1", F.lit(True))
    legs = scratch.save(timed.where(open_).select("src", "dst", "leaves", "arrives").distinct(), "legs")

    trips = lost.select("src", "dst", F.col("leaves").alias("at")).distinct()
    direct = _earliest(trips, legs).withColumnRenamed("arrival", "direct")
    # An airport without flights has no row here, and then there is no change to look for.
    leaving, coming = legs.groupBy("src").agg(F.count("*").alias("leaving")), legs.groupBy("dst").agg(F.count("*").alias("coming"))
    trips = trips.join(direct, ["src", "dst", "at"], "left").join(leaving, "src", "left").join(coming, "dst", "left")
    trips = scratch.save(trips.select("src", "dst", "at", "direct", (F.col("leaving") <= F.col("coming")).alias("outward")), "trips")

    last = legs.agg(F.max("arrives")).first()[0]
    waiting, window, changed = trips.where("outward is not null"), FIRST_WINDOW, []
    while first := waiting.agg(F.min("at").alias("at")).where("at is not null").first():
        # Only an earlier arrival than the direct flight's is worth a change.
        end = F.col("at") + window
        asked = waiting.withColumn("until", F.least(F.col("direct") - 1, end))
        changed.append(scratch.save(_by_one_change(asked, legs, window), "changed"))
        if first["at"] + window >= last:
            break
        late = waiting.where(F.col("direct").isNull() | (F.col("direct") - 1 > end))
        waiting, window = scratch.save(late.join(changed[-1], ["src", "dst", "at"], "left_anti"), "waiting"), window * WIDER
    found = trips.select("src", "dst", "at", F.col("direct").alias("arrival"), F.lit(0).alias("changes")).where("arrival is not null")
    for some in changed:
        found = found.unionByName(some.withColumn("changes", F.lit(1)))
    found = found.groupBy("src", "dst", F.col("at").alias("leaves")).agg(F.min(F.struct("arrival", "changes")).alias("best"))

    at_time = lambda minutes, name: F.timestamp_seconds(F.col(minutes) * 60).alias(name)
    return lost.join(found, ["src", "dst", "leaves"], "left").select(
        F.col("src").alias("origin"), F.col("dst").alias("dest"), at_time("leaves", "departs"), at_time("arrives", "arrives"), "flights",
        at_time("best.arrival", "new_arrival"), F.col("best.changes").cast("bigint").alias("changes"))


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Each aircraft's flights in sequence, and how much delay one hands on to the next.

    Flights that didn't take place or name no aircraft are left out. Repeated ones count
    once, with their greatest delays. ``leg`` numbers flights that each start where the
    last one ended, after its planned arrival. ``inherited`` is the part of a departure's
    delay that the aircraft's late arrival explains, and ``chain`` how many legs in a row
    inherited some. An aircraft's own flights are few, so each is one window's work.
    """
    flown = F.coalesce(F.col("Cancelled") != "1", F.lit(True)) & F.coalesce(F.col("Diverted") != "1", F.lit(True))
    named = flights.where(flown & ~F.col("TailNum").rlike(r"^(0*|NA)\z"))
    late = lambda column: F.when(F.col(column).rlike(r"^-?[0-9]{1,9}\z"), F.col(column).try_cast("long")).otherwise(0)
    legs = planned_flights(named, round_trips=True).select(
        F.col("TailNum").alias("tail"), (midnight() + F.col("leaves")).alias("departs"), (midnight() + F.col("arrives")).alias("arrives"),
        F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), late("ArrDelay").alias("late_in"), late("DepDelay").alias("late_out"))
    legs = legs.groupBy("tail", "departs", "arrives", "origin", "dest").agg(F.max("late_in").alias("late_in"), F.max("late_out").alias("late_out"))

    own = Window.partitionBy("tail").orderBy("departs", "arrives", "origin", "dest")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    before = F.lag(F.struct("dest", "arrives", "late_in")).over(own)
    legs = legs.withColumn("before", before)
    follows = F.coalesce((F.col("before.dest") == F.col("origin")) & (F.col("before.arrives") <= F.col("departs")), F.lit(False))
    handed_on = F.least("late_out", F.col("before.arrives") + F.col("before.late_in") - F.col("departs"))
    legs = legs.withColumns({"follows": follows, "inherited": F.when(follows, F.greatest(F.lit(0), handed_on)).otherwise(0).cast("long")})
    legs = legs.withColumn("at", F.row_number().over(own))
    last = lambda start: F.max(F.when(start, F.col("at"))).over(so_far)
    at_time = lambda minutes: F.timestamp_seconds(F.col(minutes) * 60).alias(minutes)
    return legs.select(
        "tail", at_time("departs"), at_time("arrives"), "origin", "dest", (F.col("at") - last(~F.col("follows")) + 1).cast("bigint").alias("leg"),
        "inherited", (F.col("at") - last(F.col("inherited") == 0)).cast("bigint").alias("chain"))
