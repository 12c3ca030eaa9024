"""Tests for writing downloads to the landing directory and reading them back."""

from __future__ import annotations

import pytest

from railtally.jobs.save import save_downloads
from railtally.sources.landing import list_landing, read_landing, write_landing
from tests.builders import download_row, read_files, make_df, write_landing_file


def save(spark, landing_dir, **contents: str) -> dict[str, bool]:
    downloads = make_df(
        spark,
        "snapshot_files",
        [download_row(f"east/{day}.csv", text) for day, text in contents.items()],
    )
    return {
        row.file_name.removesuffix(".csv"): row.saved
        for row in save_downloads(downloads, str(landing_dir)).collect()
    }


def test_skips_only_consecutive_duplicate_downloads(spark, tmp_path):
    bom_text = "\N{BYTE ORDER MARK}é;\r\n"

    saved = save(spark, tmp_path, d1=bom_text, d2=bom_text, d3="", d4=bom_text)

    assert saved == {"d1": True, "d2": False, "d3": True, "d4": True}
    assert read_files(tmp_path) == {
        "east/d1.csv": bom_text.encode(),
        "east/d3.csv": b"",
        "east/d4.csv": bom_text.encode(),
    }


def test_later_run_deduplicates_against_existing_files(spark, tmp_path):
    save(spark, tmp_path, d1="a")

    assert save(spark, tmp_path, d2="a", d3="b") == {"d2": False, "d3": True}
    assert save(spark, tmp_path, d3="c") == {"d3": True}
    assert read_files(tmp_path) == {"east/d1.csv": b"a", "east/d3.csv": b"c"}


@pytest.mark.parametrize(
    ("pattern", "count"), [("*", 8), ("*.csv", 6), ("{a,c}[^2].*", 4)]
)
def test_distributed_listing_matches_reader_including_empty_files(
    spark, tmp_path, pattern, count
):
    for dataset, content in (("full", "x"), ("empty", ""), ("_hidden", "")):
        for name in (
            "a1.csv",
            "a2.csv",
            "b1.csv",
            "c1.txt",
            "_draft.csv",
            ".a1.csv.crc",
        ):
            write_landing_file(tmp_path, f"{dataset}/{name}", content)

    listing_df = list_landing(spark, str(tmp_path), pattern)

    sizes = {
        (*row[:2], len(row.content))
        for row in read_landing(spark, str(tmp_path), pattern).collect()
    }
    assert set(listing_df.drop("uri").collect()) == sizes and len(sizes) == count
    write_landing_file(tmp_path, "later/a1.csv", "")
    assert listing_df.count() == count + 1, "the plan holds no list of files"


def test_special_characters_in_names_round_trip_without_path_traversal(spark, tmp_path):
    names = ["..", "../up", "_hidden", "a b+c", "100%", "%41", "é:[x]*", "k=v"]
    rows = [
        {"dataset_id": name, "file_name": f"{name}.csv", "content": name[2:]}
        for name in names
    ]
    landing = tmp_path / "landing folder"

    write_landing(make_df(spark, "snapshot_files", rows), str(landing))

    assert all(
        path.startswith("landing folder/") and path.count("/") == 2
        for path in read_files(tmp_path)
    )
    assert {
        (*row[:2], bytes(row.content))
        for row in read_landing(spark, str(landing)).collect()
    } == {(name, f"{name}.csv", name[2:].encode()) for name in names}


def test_file_name_filter_prunes_other_files(spark, tmp_path):
    downloads = [download_row(f"east/d{day}.csv", "x") for day in range(4)]
    write_landing(make_df(spark, "snapshot_files", downloads), str(tmp_path))

    files = read_landing(spark, str(tmp_path)).filter("length(content) > 0")

    assert (
        files.filter("file_name = 'd2.csv'").rdd.getNumPartitions()
        == 1
        < files.rdd.getNumPartitions()
    )
