"""Crawl test data. All IDs, corrupted values and malformed lines are synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from swarmlens import Crawl
from swarmlens.networks.queries import ORDER_LINES
from swarmlens.sources.tables import (
    ACTIVITY,
    EDGE_LINES,
    MEMBERSHIP_LINES,
    REPORTS,
    SECOND_SIGHTINGS,
    SIGHTINGS,
    TORRENTS,
)

TABLES = (
    SIGHTINGS,
    ACTIVITY,
    TORRENTS,
    REPORTS,
    EDGE_LINES,
    MEMBERSHIP_LINES,
    ORDER_LINES,
    SECOND_SIGHTINGS,
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}

MAY_1 = datetime.date(2016, 5, 1)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark, schema: str, rows):
    """Create a small DataFrame via Arrow, so that no Python worker is needed."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, rows_by_table: dict) -> str:
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(table, [])),
            table.path_in(folder),
        )
    return str(folder)


def make_sighting(torrent, peer, asnumber=1, country="CH", day=1, hour=0):
    """Build a sighting row dated in May 2016."""
    return (torrent, peer, asnumber, country, 2016, 5, day, hour)


def make_small_tables() -> dict:
    """Build a two-day dataset that is small enough to verify by hand, intended for a cap of 2.

    p9 exceeds the cap, p5 and p6 have no known AS or country, and p3 has no activity row on the second day.
    h1 has one failed report, h2 and h4 have no seeders, and h3 has no report.
    """
    sightings = [
        ("h1", "p1", 9, "CH", 1, 0),
        ("h1", "p1", 9, "CH", 1, 1),
        ("h1", "p2", 9, "CH", 1, 0),
        ("h1", "p3", 10, "DE", 1, 0),
        ("h1", "p4", 10, "DE", 1, 1),
        ("h1", "p5", 0, "null", 1, 0),
        ("h1", "p9", 11, "US", 1, 0),
        ("h2", "p1", 9, "CH", 1, 0),
        ("h2", "p3", 10, "DE", 1, 0),
        ("h2", "p6", None, None, 1, 0),
        ("h3", "p2", 9, "CH", 1, 0),
        ("h3", "p7", 11, "US", 1, 0),
        ("h4", "p4", 10, "DE", 1, 1),
        ("h4", "p7", 11, "US", 1, 1),
        ("h1", "p1", 9, "CH", 2, 0),
        ("h1", "p3", 10, "DE", 2, 0),
    ]
    torrent_counts = {
        "p1": 2,
        "p2": 2,
        "p3": 2,
        "p4": 2,
        "p5": 1,
        "p6": 1,
        "p7": 2,
        "p9": 3,
    }
    reports = [
        ("h1", 1, 2, 3),
        ("h1", 1, 4, 5),
        ("h1", 50, 50, 0),
        ("h2", 0, 5, 5),
        ("h4", 0, 2, 2),
    ]
    return {
        SIGHTINGS: [make_sighting(*row) for row in sightings],
        ACTIVITY: [(peer, count, 2016, 5, 1) for peer, count in torrent_counts.items()]
        + [("p1", 1, 2016, 5, 2)],
        TORRENTS: [
            ("h1", 2.0, "GB"),
            ("h2", 512.0, "MB"),
            ("h3", 1048576.0, "KB"),
            ("h4", 1073741824.0, "B"),
        ],
        REPORTS: [(*report, 2016, 5, 1) for report in reports],
    }


def make_crawl(spark, rows_by_table: dict) -> Crawl:
    sightings, activity, torrents, reports = (
        make_dataframe(spark, table.schema, rows_by_table.get(table, []))
        for table in TABLES[:4]
    )
    return Crawl.from_frames(
        sightings=sightings, activity=activity, torrents=torrents, reports=reports
    )


def small_crawl(spark) -> Crawl:
    return make_crawl(spark, make_small_tables())


def make_edge_case_tables(seed: int = 7) -> dict:
    """Generate a dense random crawl in which every column contains edge-case values for its type."""
    rng = random.Random(seed)
    edge_case_strings = [
        None,
        "",
        " ",
        "a\tb",
        "line\nbreak\r",
        "100%09",
        "\ufeffmark",
        "\uffee",
        "\U0001f30d",
        "x" * 1500,
    ]
    torrents = [f"{i:040x}" for i in range(10, 28)] + [
        f"{10:040X}",
        f"{11:040x}\n",
        *edge_case_strings,
    ]
    peers = [f"peer{i}" for i in range(30)] + edge_case_strings
    as_numbers = [None, 0, -5, 9, 10, 11, 100, 65001, 2**31 - 1]
    countries = ["null", "NULL", "CH", "ch", "CH ", "DE", "NA", *edge_case_strings]
    hours = [None, -1, 24, 0, 1, 2, 4, 18, 20, 20, 22, 23]
    typical_dates = [(2016, 2, day) for day in range(23, 30)] + [
        (2016, 3, 1),
        (2016, 3, 7),
    ]
    boundary_dates = [
        (2015, 12, 31),
        (2016, 1, 1),
        (1, 1, 1),
        (1582, 10, 10),
        (1969, 12, 31),
        (9999, 12, 31),
    ]
    invalid_dates = [
        (2015, 2, 29),
        (1900, 2, 29),
        (2016, 4, 31),
        (2016, 13, 1),
        (2016, 2, 0),
        (0, 1, 1),
        (10000, 1, 1),
    ]
    dates = (
        3 * typical_dates
        + 14 * [(2016, 3, 1)]
        + boundary_dates
        + invalid_dates
        + [(None, 2, 3), (2016, None, 3), (2016, 2, None)]
    )

    def generate_rows(count, *domains, with_date=False):
        rows = [
            (*map(rng.choice, domains), *(rng.choice(dates) if with_date else ()))
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    sightings = [
        (*row, rng.choice(hours))
        for row in generate_rows(
            1800, torrents, peers, as_numbers, countries, with_date=True
        )
    ]
    units = [None, "", "KB", "MB", "GB", "GB", "gb", "TB"]
    counts = [None, 0, 0, 1, 3, 7, -3, 2**33]
    ids = [str(i) for i in range(1, 25)] + [
        "+7",
        "007",
        "-3",
        "-0",
        str(2**63 - 1),
        str(-(2**63)),
    ]
    invalid_ids = ["", " 4", "4 ", "4.0", "1e3", "AS4", "\u0664", str(2**63)]
    weights = [
        "0.25",
        "1.0E-5",
        "3",
        "40.",
        ".5",
        " 2.5 ",
        "+1e2",
        "900",
        "0",
        "-1.5",
        "2\textra\t",
    ]
    invalid_weights = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "0,5",
        "1d",
        "0x1p3",
        ".",
        "1e",
        "1_0",
        "2\n",
        "2\r",
    ]
    paths = [
        "archive/maxtorrents10/11/7/part-00000",
        "archive/maxtorrents10/11/7/part-00001",
        "archive/maxtorrents010/11/07/5",
        "archive/maxtorrents5/10/8/0/part-00000",
        "maxtorrents999999999/13/40/25/part",
        "archive/maxtorrents5/10/8/",
        "archive/MaxTorrents5/10/8/part-00000",
        "archive/maxtorrents1234567890/10/8/part-00000",
        "archive/maxtorrents5/10/8/1/2/part-00000",
    ]
    edge_rows = generate_rows(
        260, 4 * ids + invalid_ids, 4 * ids + invalid_ids, 5 * weights + invalid_weights
    )
    edge_lines = ["\t".join(row) for row in edge_rows] + [
        "",
        "1\t2",
        "1,2,0.5",
        "source\ttarget\tweight",
        "\t\t",
    ]
    membership_lines = [
        f"{torrent}\t{peer}" for torrent, peer in generate_rows(300, torrents, peers)
    ] + ["", "cut", "a,b", "\t"]
    return {
        SIGHTINGS: sightings + sightings[:100],
        ACTIVITY: generate_rows(
            1500, peers, [None, -1, 0, 1, 2, 3, 5, 10, 11, 60, 2000], with_date=True
        ),
        TORRENTS: generate_rows(
            60, torrents, [None, 0.0, -0.0, 1.1, 3.0, 700.25], units
        ),
        REPORTS: generate_rows(1200, torrents, counts, counts, counts, with_date=True),
        EDGE_LINES: [(rng.choice(paths), line) for line in 2 * edge_lines],
        MEMBERSHIP_LINES: [(line,) for line in membership_lines],
        ORDER_LINES: generate_rows(
            200, range(30), [None, *range(8)], [None, *range(5)]
        ),
        SECOND_SIGHTINGS: [
            (
                *row[:2],
                rng.choice([row[2], *as_numbers]),
                rng.choice(countries),
                *row[4:7],
                rng.choice([row[7], row[7], 5]),
            )
            for row in rng.choices(sightings, k=1500)
        ],
    }
