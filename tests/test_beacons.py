"""Regular contacts against their definition, channel by channel."""

import datetime as dt
import random
from statistics import median

import pytest

from flowlens.operators.beacons import beacons
from tests.conftest import rows

SCHEMA = "src_ip string, dst_ip string, dport int, protocol_type string, first_us long"
HOUR = 3600 * 1_000_000


def found(spark, flows, **settings):
    return beacons(spark.createDataFrame(flows, SCHEMA), lambda x: x.checkpoint(), **settings)


def expected(flows, least):
    time = lambda us: dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)
    for channel in {f[:4] for f in flows}:
        starts = sorted(f[4] for f in flows if f[:4] == channel)
        gaps = [b - a for a, b in zip(starts, starts[1:])]
        if len(starts) >= least:
            middle = median(gaps) if gaps else None
            jitter = median(abs(g - middle) for g in gaps) / middle if middle else None
            yield (*channel, len(starts), time(starts[0]), time(starts[-1]), middle / 1e6 if gaps else None, jitter,
                   jitter is not None and jitter <= 0.1)


@pytest.mark.parametrize("least, stretch", [(5, 3600), (1, 1), (2, 40), (5, 10 ** 6)])
def test_equals_definition_with_a_busy_channel(spark, least, stretch):
    rng = random.Random(3)
    flows = [("busy", "server", 443, "tcp", rng.randrange(4 * HOUR)) for _ in range(600)]
    flows += [(f"m{rng.randrange(30)}", "server", rng.choice([53, 80]), "udp", rng.randrange(9) * 20_000_000) for _ in range(300)]
    flows += [("calm", "server", 80, "tcp", i * HOUR + rng.randrange(HOUR // 20)) for i in range(12)]
    flows += [("same", "server", 80, "tcp", 7)] * 6
    for partitions in (1, 70):
        contacts = found(spark, flows, min_flows=least, stretch_seconds=stretch, partitions=partitions)
        assert rows(contacts.collect()) == rows(expected(flows, least))


def test_a_large_capture_is_sorted_in_more_partitions(spark):
    stored = []
    flows = spark.createDataFrame([(f"m{i}", "server", 80, "tcp", i) for i in range(500)], SCHEMA)
    beacons(flows, lambda x: stored.append(x) or x, partitions=70)
    assert stored[0].rdd.getNumPartitions() == 70


def test_even_distances_have_no_jitter(spark):
    flows = [("a", "b", 80, "tcp", 5 + i * 700 * 1_000_000) for i in range(20)]
    row, = found(spark, flows).collect()
    assert (row.interval_seconds, row.jitter, row.beacon) == (700.0, 0.0, True)
    later, = found(spark, [(*f[:4], f[4] + HOUR) for f in flows]).collect()
    assert later[7:] == row[7:] and later.first_start - row.first_start == dt.timedelta(hours=1)
    assert found(spark, flows[:4]).count() == found(spark, []).count() == 0
