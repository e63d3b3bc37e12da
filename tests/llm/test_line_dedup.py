"""Repeated lines against a plain walk over small documents, and against SQL."""

import re

import pytest

from barlake.llm import jobs
from barlake.llm.line_dedup import REPEATED_LINES_SQL, drop_repeated_lines
from tests.compare import duck

MENU = "Home | About us | Contact | Imprint"


def plain(rows, least_docs=3, least_chars=20):
    """(doc_id, text, n_lines, n_dropped) by the definition."""
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    split = [(i, (text or "").split("\n")) for i, text in rows]
    holders = {}
    for i, lines in split:
        for line in lines:
            holders.setdefault(key(line), set()).add(-1 if i is None else i)
    out = []
    for i, lines in split:
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs
                or max(holders[key(x)]) == (-1 if i is None else i)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


ROWS = [
    (1, f"{MENU}\nfirst text\n  {MENU.upper()}\t\n\nend"), (2, f"second text\n{MENU}"), (3, MENU), (4, f"{MENU}\r\n\nlast"),
    (5, None), (6, ""), (7, "\n\n"), (8, "É" * 20 + "\nshort"), (9, "é" * 20 + "\nshort"), (10, "É" * 20 + " \nshort"),
    (11, "É" * 20 + "\nshort"), (12, "nineteen characters"), (13, "nineteen characters"), (14, "nineteen characters"),
    (15, "a line that stands twice in one text\n" * 2), (16, "a line that stands twice in one text"),
    (17, " no-break spaces are text "), (18, "no-break spaces are text"), (19, "no-break spaces are text"),
]


def test_small_documents_with_odd_rows(spark, documents):
    got = drop_repeated_lines(documents(*ROWS))
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(ROWS)


def test_repeated_and_missing_ids(spark, documents):
    rows = [(1, f"{MENU}\na"), (1, f"{MENU}\na"), (1, f"b\n{MENU}"), (None, f"c\n{MENU}"), (None, MENU), (2, f"{MENU}\n{MENU}\nd")]
    assert sorted(map(tuple, drop_repeated_lines(documents(*rows)).collect()), key=str) == plain(rows)
    two = rows[:3] + rows[5:]
    assert sorted(map(tuple, drop_repeated_lines(documents(*two)).collect()), key=str) == plain(two)


def test_no_documents(spark, documents):
    assert drop_repeated_lines(documents()).collect() == []


def test_long_text_of_repeated_lines(spark, documents):
    lines = [f"line number {i} of a long list of lines" for i in range(60_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(lines[::2])), (3, "\n".join(lines[::4]))]
    got = {r.doc_id: r for r in drop_repeated_lines(documents(*rows)).collect()}
    assert [got[i].n_dropped for i in (1, 2, 3)] == [15_000, 15_000, 0]
    assert got[1].text == "\n".join(x for i, x in enumerate(lines) if i % 4)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_gives_what_the_sql_gives(spark, folder, request):
    tables = request.getfixturevalue(folder)
    con = duck(tables)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    got = jobs.lines_without_repeats(spark, tables).collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(REPEATED_LINES_SQL).fetchall())
    assert sum(r.n_dropped for r in got) > 0
