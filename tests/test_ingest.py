"""Test what the ingestion jobs load and quarantine. All malformed lines and rows are synthetic."""

import pytest
from swarmlens.ingest import derived_tables
from swarmlens.ingest.archive import EdgeArchive
from swarmlens.ingest.edge_lines import (
    InvalidEdgeLine,
    load_graph,
    merge_edges,
    parse_edge_lines,
)
from swarmlens.ingest.membership_dump import write_membership_network
from swarmlens.ingest.sightings import load_sightings
from swarmlens.sources.edge_files import read_lines
from swarmlens.sources.layouts import TREE_LAYOUT
from swarmlens.sources.tables import SIGHTINGS
from tests.made_up import MAY_1, make_crawl, make_dataframe, make_sighting
from tests.support import list_data_files, read_sorted_lines, rows


def write_files(folder, contents):
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return folder


def test_parse_edge_lines_reports_first_rejection_reason(spark):
    expected_reasons = {
        "+1\t-2\t 1.5e3 \tignored": None,
        "9223372036854775807\t007\t.5": None,
        "": "too_few_fields",
        "x\t2": "too_few_fields",
        " 1\tx\tx": "bad_src",
        "9223372036854775808\t2\t3": "bad_src",
        "1\t2.0\tx": "bad_dst",
        **{
            f"1\t2\t{weight}": "bad_weight"
            for weight in ("", "NaN", "-Infinity", "1e400", "0,5", "2f", "3\n")
        },
    }
    parsed_df = parse_edge_lines(
        make_dataframe(spark, "line string", [(line,) for line in expected_reasons])
    )
    assert dict(rows(parsed_df.select("line", "reason"))) == expected_reasons


def test_load_graph_preserves_direction_duplicates_and_self_loops(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a/part-0": "5\t4200000000\t1.0E-5\n5\t5\t0\n",
            "b/c/part-0": "5\t3\t-1\n5\t3\t-1\textra\n",
        },
    )
    graph = load_graph(spark, tmp_path)
    assert rows(graph.edges) == [
        (5, 3, -1.0),
        (5, 3, -1.0),
        (5, 5, 0.0),
        (5, 4200000000, 1e-5),
    ]
    assert rows(graph.vertices) == [(3, 1), (5, 1), (4200000000, 1)]


def test_invalid_line_raises_in_strict_mode_and_is_rejected_in_lenient_mode(spark):
    lines_df = make_dataframe(spark, "line string", [("1\t2\t3",), ("CH\tDE\t4",)])
    with pytest.raises(InvalidEdgeLine, match="bad_src"):
        load_graph(spark, lines_df)
    assert rows(load_graph(spark, lines_df, strict=False).rejected) == [
        ("CH\tDE\t4", "bad_src")
    ]
    assert rows(load_graph(spark, lines_df, ids="string").edges) == [
        ("1", "2", 3.0),
        ("CH", "DE", 4.0),
    ]


def test_merge_edges_ignores_direction_and_is_associative(spark):
    edge_lists = [
        [(10, 9, 1.0), (4, 4, 9.0)],
        [(9, 10, 0.5), (1, 2, 2.0)],
        [(2, 1, -2.0)],
    ]
    first_df, second_df, third_df = (
        make_dataframe(spark, "src bigint, dst bigint, weight double", edges)
        for edges in edge_lists
    )
    assert rows(merge_edges(first_df, second_df, third_df)) == [
        (1, 2, 0.0),
        (9, 10, 1.5),
    ]
    assert rows(merge_edges(merge_edges(third_df, first_df), second_df)) == [
        (1, 2, 0.0),
        (9, 10, 1.5),
    ]


def test_archive_reimport_adds_only_new_files(spark, tmp_path):
    files = {
        "maxtorrents10/2/15/part-0": "1\t2\t0.5\n1\t2\t0.5\nbroken\n",
        "notes/part-0": "1\t2\t9\n",
    }
    archive = EdgeArchive(spark, tmp_path / "out")
    archive.import_lines(read_lines(spark, write_files(tmp_path / "in", files)))
    assert rows(archive.inventory()) == [(10, 2, 15, -1, 1, 2, 1, 1.0)]

    files = {
        "maxtorrents10/2/15/part-1": "3\t4\t2\n",
        "maxtorrents5/3/1/20/part-0": "\n",
    }
    archive.import_lines(read_lines(spark, write_files(tmp_path / "in", files)))
    assert rows(archive.inventory()) == [
        (5, 3, 1, 20, 1, 0, 1, 0.0),
        (10, 2, 15, -1, 2, 3, 1, 3.0),
    ]
    assert rows(archive.quarantined().drop("path")) == [
        ("", "too_few_fields"),
        ("1\t2\t9", "unfit_path"),
        ("broken", "too_few_fields"),
    ]


def test_archive_reimport_adds_only_appended_lines(spark, tmp_path):
    archive = EdgeArchive(spark, tmp_path / "out")
    for text in [
        "1\t2\t0.5\nbroken\n",
        *["1\t2\t0.5\nbroken\n1\t2\t0.5\n3\t4\t2\nbroken\n"] * 2,
    ]:
        archive.import_lines(
            read_lines(
                spark, write_files(tmp_path / "in", {"maxtorrents10/2/15/part-0": text})
            )
        )
    assert rows(archive.inventory()) == [(10, 2, 15, -1, 1, 3, 2, 3.0)]


def test_archive_imports_native_partition_layout(spark, tmp_path):
    files = {
        f"max_torrents=10/year={year}/month=2/day=15/hour=3/part-0": "1\t2\t0.5\n"
        for year in (2015, 2016)
    }
    archive = EdgeArchive(spark, tmp_path / "out", TREE_LAYOUT)
    archive.import_lines(read_lines(spark, write_files(tmp_path / "in", files)))
    assert rows(archive.inventory()) == [
        (10, year, 2, 15, 3, 1, 1, 0, 0.5) for year in (2015, 2016)
    ]


def test_ids_are_decoded_only_in_escaped_mode(spark, tmp_path):
    folder = write_files(tmp_path, {"part-0": "a%25b\ta%b\t1\n"})
    assert rows(load_graph(spark, folder, ids="string").edges) == [
        ("a%25b", "a%b", 1.0)
    ]
    assert rows(load_graph(spark, folder, ids="escaped").edges) == [("a%b", "a%b", 1.0)]


def test_builds_torrent_network_from_membership_dump(spark, tmp_path):
    dump = "a3f2\tx\na3f2\ty\na3f2\tz\n8c97\ty\n8c97\tx\tmore\nbd62\tz\nbd62\tz\ncut\n\tx\n1\tbusy\n2\tbusy\n3\tbusy\n"
    edges_df = write_membership_network(
        spark, write_files(tmp_path, {"dump": dump}) / "dump", tmp_path / "out", cap=2
    )
    assert rows(edges_df) == [("8c97", "a3f2", 2), ("a3f2", "bd62", 1)]
    assert read_sorted_lines(tmp_path / "out/edges") == [
        "8c97\ta3f2\t2",
        "a3f2\tbd62\t1",
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert rows(quarantined_df.select("line", "reason")) == [
        ("\tx", "no_torrent"),
        ("cut", "too_few_fields"),
    ]


def test_load_sightings_reports_status_counts_and_deduplicates(spark, tmp_path):
    torrent = "ab" * 20
    valid_row = make_sighting(torrent, "p", None, None)
    invalid_rows = [
        make_sighting(torrent, "p", day=32),
        make_sighting(torrent, ""),
        make_sighting("zz", "p"),
        make_sighting(torrent, "p", hour=24),
    ]
    raw_df = make_dataframe(
        spark, SIGHTINGS.schema, [valid_row] * 3 + invalid_rows + invalid_rows[:1]
    )
    assert rows(load_sightings(raw_df, tmp_path)) == [
        (None, "bad_date", 2),
        (MAY_1, "bad_hour", 1),
        (MAY_1, "bad_infohash", 1),
        (MAY_1, "loaded", 1),
        (MAY_1, "no_id", 1),
        (MAY_1, "repeat", 2),
    ]
    assert all(
        name.startswith("year=2016/month=5/day=1/")
        for name in list_data_files(tmp_path / "sightings")
    )

    load_sightings(
        raw_df.union(
            make_dataframe(spark, SIGHTINGS.schema, [make_sighting(torrent, "q")])
        ),
        tmp_path,
    )
    assert rows(SIGHTINGS.read(spark, tmp_path / "sightings")) == [
        valid_row,
        make_sighting(torrent, "q"),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "status", "copies"
    )
    assert rows(quarantined_df) == [
        ("bad_date", 2),
        ("bad_hour", 1),
        ("bad_infohash", 1),
        ("no_id", 1),
    ]


def test_swarm_records_contain_sorted_as_list(small_crawl, tmp_path):
    records_df = derived_tables.write_swarm_records(
        small_crawl, tmp_path / "records", cap=2
    )
    assert rows(
        records_df.select("infohash", "size_gib", "seeders", "leechers", "ases")
    ) == [
        ("h1", 2.0, 2, 6, [(9, 2), (10, 2)]),
        ("h2", 0.5, 0, 5, [(9, 1), (10, 1)]),
        ("h4", 1.0, 0, 2, [(10, 1), (11, 1)]),
    ]


def test_missing_countries_are_imputed_from_most_common_country_per_as(spark, tmp_path):
    locations = [
        (1, "DE"),
        (1, "CH"),
        (1, None),
        (1, "null"),
        (2, "null"),
        (2, None),
        (0, None),
    ]
    crawl = make_crawl(
        spark,
        {
            SIGHTINGS: [
                make_sighting("h", f"p{n}", *location)
                for n, location in enumerate(locations)
            ]
        },
    )
    as_countries_df = derived_tables.write_imputed_sightings(
        crawl, tmp_path / "located"
    )
    assert rows(as_countries_df) == [(1, "CH", 0.5, 2, 2), (2, None, None, 0, 0)]
    imputed_df = SIGHTINGS.read(spark, tmp_path / "located")
    assert [row[3] for row in rows(imputed_df)] == [
        "DE",
        "CH",
        "CH",
        "CH",
        "null",
        None,
    ]
