"""Test file listing for directories with many files."""

from tallymine.sources import filesystem
from tallymine.sources.text import read_text_tree
from tests.support import rows_of, write_file


def test_large_directory_is_listed_in_bulk_including_hidden_files(
    spark, tmp_path, monkeypatch
):
    paths = [
        *(f"flat/note {n}.txt" for n in range(150)),
        "flat/.hidden",
        "other/_deep/last.txt",
    ]
    for path in paths:
        write_file(tmp_path / path, f"{path}\n")
    original_entries = filesystem._entries
    fetch_counts = []
    monkeypatch.setattr(
        filesystem,
        "_entries",
        lambda *args: fetch_counts.append(len(args[1])) or original_entries(*args),
    )
    assert rows_of(read_text_tree(spark, str(tmp_path))) == sorted(
        zip(paths, paths, strict=True)
    )
    assert sum(fetch_counts) < 10
