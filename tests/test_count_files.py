"""Yearly CSV files with different separators, column orders and values that run over lines."""

from __future__ import annotations

from pedalstats.sources.count_files import import_count_files

# All file contents here are made up for the tests.
SEMICOLONS = (
    " Counter id ;Counter name; Hourly count;Count date and time;Installation date;Photo link;Geographic coordinates\n"
    "1; Rue A ;12;2018-01-01T00:00:00+01:00;2017-05-01;;48.8,2.3\n"
    "1; Rue A ;12;2018-01-01T00:00:00+01:00;2017-05-01;;48.8,2.3\n"
    "2;Rue B;nan;2018-01-01T01:00:00+01:00;;http://x;48.9,2.4;surplus\n"
    '3;"say ""hi""; \\ ok";NA;;;;\n'
)
COMMAS = (
    '"Counter id","Counter name","Count date and time","Hourly count","Geographic coordinates","Photo link"\n'
    '4,"Rue\nC",2023-01-01T00:00:00,7,"4.88e+01,2.3e+00",\n'
    "5,Rue D,2023-01-01T01:00:00,8\n"
)


def test_layouts_align_by_name(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "2018_counts.csv").write_text(SEMICOLONS)
    (folder / "2023-counts.csv").write_text(COMMAS)
    got = sorted((tuple(r) for r in import_count_files(spark, str(folder)).collect()), key=str)
    first = ("1", " Rue A ", "12", "2018-01-01T00:00:00+01:00", "2017-05-01", None, "48.8,2.3", "2018_counts.csv")
    assert got == [
        first,
        first,
        ("3", 'say "hi"; \\ ok', "NA", None, None, None, None, "2018_counts.csv"),
        ("4", "Rue\nC", "7", "2023-01-01T00:00:00", None, None, "4.88e+01,2.3e+00", "2023-counts.csv"),
        ("5", "Rue D", "8", "2023-01-01T01:00:00", None, None, None, "2023-counts.csv"),
    ]
