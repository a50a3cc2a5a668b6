"""The registry of names, on export lines made up for the test."""

from tallyho.plans import registry


def line(name, first, sex="Ž", rest="0", fields=117):
    return ",".join([name, "7", sex, str(first), *[rest] * (fields - 1), "src", ""])


def export(spark):
    texts = [
        ("a", "JMÉNO,KÓD,POHLAVÍ"),
        ("a", ""),
        ("a", line("ZOÉ", 3)),
        ("a", line("ZOÉ", 3) + "\r"),  # the same line again
        ("b", line("ZOÉ", 3)),  # another file
        ("b", line(" zoe\u0301 ", " 4 ")),  # other case, outer spaces and Unicode form
        ("b", line('"NOVÁ, ZOÉ"', 1, sex="M")),
        ("b", line("EVA", 0)),  # nobody
        ("b", line("EVA", "x")),
        ("b", line("EVA", "+1")),
        ("b", line("EVA", 1, sex="F")),
        ("b", line("EVA", 1, fields=116)),
        ("b", line(" ", 1)),
    ]
    rows = [(i, file, i, text) for i, (file, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_registry_folds_spellings_and_counts_repeats_once(spark):
    found = sorted(map(tuple, registry.registry_of(export(spark)).collect()))
    assert found == [("NOVÁ, ZOÉ", "M", 1900, 1), ("ZOÉ", "Ž", 1900, 10)]


def test_job_sets_bad_lines_aside_and_replaces_the_table(spark, tmp_path):
    good, bad = str(tmp_path / "registry"), str(tmp_path / "bad")
    for _ in range(2):
        registry.registry_job(export(spark), good, bad)
    assert spark.read.parquet(good).count() == 2
    assert sorted(r.line_id for r in spark.read.parquet(bad).collect()) == [8, 9, 10, 11, 12]
