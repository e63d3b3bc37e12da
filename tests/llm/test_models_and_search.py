"""Quality, toxicity, nearest vectors, benchmark leaks and licences on made-up rows."""

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import benchmark_leaks, licenses, neighbours, quality, toxicity
from barlake.llm.words import text_bytes
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def rated(spark, documents):
    """Plain, shouted and repeated texts with grades 2, 1 and 0; odd ids are toxic,
    told by the made-up insults 'zargle' and 'fnorbish'."""
    rows, ratings = [], []
    for i in range(600):
        text, grade = words(i, 80), 2 - i % 3
        text = text if grade == 2 else [w.upper() + "!!" for w in text] if grade == 1 else text[:2] * 40
        toxic = i // 3 % 4 == 0
        if toxic:
            text = text[:40] + ["zargle", "fnorbish"] + text[40:]
        rows.append((i, " ".join(text)))
        ratings.append((i, grade, int(toxic)))
    rows += [(1000, None), (1001, "")]
    labels = spark.createDataFrame(ratings + [(1000, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    return documents(*rows), labels


def test_expected_grade_follows_the_ratings(rated):
    docs, labels = rated
    known = {r.doc_id: r.quality for r in labels.collect()}
    model = quality.fit(docs, labels.where("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in quality.grade(docs, model).collect()}
    held_out = [i for i in range(600) if i % 2]
    assert np.mean([round(got[i].expected_grade) == known[i] for i in held_out]) > 0.95
    assert all(0 <= r.above_lowest <= 1 for r in got.values()) and len(got) == 602
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_without_ratings_every_text_is_kept(rated):
    docs, labels = rated
    for some in (labels.limit(0), labels.where("quality = 1")):
        assert quality.grade(docs, quality.fit(docs, some)).where("kept").count() == docs.count()


def test_toxic_texts_score_higher(rated):
    docs, labels = rated
    toxic = {r.doc_id for r in labels.where("toxic = 1 and doc_id is not null").collect()}
    model = toxicity.fit(docs, labels, labels["doc_id"] % 2 == 0)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [i for i in range(600) if i % 2]
    assert np.mean([got[i].predicted == (i in toxic) for i in held_out]) > 0.95
    assert got[1000].score == got[1001].score < 0.5
    none = toxicity.fit(docs, labels, labels["doc_id"] < 0)
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}


def test_threats_of_everyday_words_are_toxic():
    # Made up for the test: ordinary texts hold the same words in other orders.
    threats = ["we know where you live and will come for you", "you will be sorry when we find your house at night"]
    draw, texts, toxic = np.random.default_rng(1), [], np.arange(1200) % 3 == 1
    for i in range(1200):
        said = threats[i // 3 % 2].split()
        text = words(i, 60)
        text[30:30] = said if toxic[i] else draw.permutation(said).tolist()
        texts.append(" ".join(text))
    model = toxicity.ToxicityModel(pa.array(texts[:800]), toxic[:800])
    assert np.mean((model.score(pa.array(texts[800:])) >= 0.7) == toxic[800:]) > 0.95


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((2000, 16)).astype("f4")
    vectors[5] = vectors[100]  # a tie at distance 0 with the next one
    vectors[4] = vectors[100]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    rows += [(3000, None, 0), (3100, [0.0] * 16, 0), (3200, [float("nan")] + [1.0] * 15, 0), (3300, [None] * 16, 0),
             (3400, [float("inf")] * 16, 0), (None, [1.0] * 16, 0), (4000, [1.0, 2.0], 0), (4001, [1.0, 3.0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, block int")
    got = neighbours.nearest(table, table["vec_id"] % 100 == 0, block_rows=500).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.pop(4000) == [(4001, 1.0)] and set(found) == set(range(0, 2000, 100))
    hits = 0
    for q, near in found.items():
        distance = np.sqrt(((vectors.astype("f8") - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(2000), distance)) if i != q][:10]
        hits += len(set(best) & {i for i, _ in near})
        assert len(near) == 10 and near == sorted(near, key=lambda n: (n[1], n[0]))
        assert all(abs(s - distance[i]) < 1e-12 for i, s in near)
    assert hits / (10 * len(found)) >= 0.9 and [i for i, _ in found[100][:2]] == [4, 5]
    assert neighbours.nearest(table.limit(0), table["vec_id"] > 0).count() == 0


QUESTION = "A farmer named Miller sells 12 kg of apples and 12 kg of pears to Jones for 40 dollars, how much did Jones pay per kg?"


@pytest.mark.parametrize("text, leaks", [
    (QUESTION, True), (f"{' '.join(words(1, 300))} {QUESTION.upper()} {' '.join(words(2, 300))}", True),
    (QUESTION.replace("12", "7").replace("Jones", "Smith").replace("kg", "lb"), True),
    ("A farmer named Otto sells 1 kg of apples and 2 kg of pears to Anna for 3 dollars, how much did Berta pay per kg?", False),
    ("A farmer named Miller sells 12 kg of wood.", False), (" ".join(words(3, 500)), False), ("", False), (None, False)])
def test_questions_with_other_numbers_are_leaks(spark, documents, text, leaks):
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, ""), (4, " ".join(words(9, 40))), (None, QUESTION)],
                                  "item_id bigint, text string")
    docs = documents((8, text), (9, " ".join(words(10, 20))))
    for parts in (50_000, 1):
        got = benchmark_leaks.find_leaks(docs, items, least_agreement=0.8, part_items=parts).collect()
        assert [(r.doc_id, r.item_id) for r in got] == [(8, 1)] * leaks
        kept = benchmark_leaks.drop_leaks(docs, items, least_agreement=0.8, part_items=parts)
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [8, 9][leaks:]
    assert benchmark_leaks.find_leaks(docs.limit(0), items).count() == 0
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0


def leaked(text, item, **options):
    index = benchmark_leaks.LeakIndex([1], pa.array([item]), **options)
    data, bounds = text_bytes(pa.array([text]))
    return [i for _, i, *_ in index.leaks(benchmark_leaks.templates(data, bounds), 0.6)]


def test_each_copy_of_an_item_is_judged_by_itself():
    sheet = [QUESTION.replace("12", str(n)).replace("40", str(n * 7)).replace("Jones", who).replace("Miller", who + "son")
             for n, who in enumerate(["Smith", "Weber", "Rossi", "Novak"], 20)]
    plain = "there were 7 boxes on the long shelf behind the green door and 9 on the floor below it"
    assert leaked(f"{plain} {plain.replace('7', '3').replace('9', '4')}", plain) == [1]
    assert leaked(" ".join([*sheet[:2], QUESTION, *sheet[2:]]), QUESTION) == [1]
    edited = QUESTION.replace("and 12 kg of pears", "and also some 12 kg of pears")
    assert leaked(" ".join([*sheet, edited]), QUESTION) == [1]
    prices = " ".join(f"one large box of the best red apples costs {n} coins today," for n in (3, 5, 8, 9))
    assert leaked(prices, prices) == [1]


def test_names_that_begin_sentences_may_change():
    item = "Tom has 5 apples. Anna has 3 more apples than Tom. Anna gives 2 apples to Ben. How many apples does Ben have?"
    other = item.replace("Tom", "Max").replace("Anna", "Lisa").replace("Ben", "Paul").replace("5", "8")
    assert leaked(f"Some plain text. {other} The end.", item) == [1]
    assert leaked("Rome is not Paris. London", "Paris") == [1] and leaked("Rome is large. London", "Paris") == []


def test_a_long_quotation_is_a_leak_whatever_its_share():
    item = words(5, 300)
    around = [" ".join(words(n, 200)) for n in (6, 7)]
    assert leaked(" ".join([around[0], *item[90:210], around[1]]), " ".join(item)) == [1]
    assert leaked(" ".join([around[0], *item[90:130], around[1]]), " ".join(item)) == []


@pytest.mark.parametrize("text, found", [
    ("Some text.\nReleased under the MIT License.\nMore", ["MIT"]), ("LICENSED UNDER CC-BY-NC 4.0", ["CC-BY-NC-4.0"]),
    ("Redistribution and use in source and binary forms,\nwith or without modification, are permitted\nprovided that the "
     "following conditions are met:", ["BSD"]),
    ("All rights reserved. All rights reserved.", ["Proprietary"] * 2), ("The rights of all are reserved for the license", []),
    ("", []), (None, []), ("the of and " * 50_000, [])])
def test_licence_notices(documents, text, found):
    got = licenses.find_licenses(documents((1, text), (1, text))).collect()
    assert sorted(r.license for r in got) == sorted(found * 2) and all(0.8 <= r.dice <= 1 for r in got)
    assert licenses.find_licenses(documents((1, text)).limit(0)).count() == 0


MIT = """{heading}

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
ISC = """ISC License

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""


def licences(documents, *texts):
    got = licenses.find_licenses(documents(*enumerate(texts))).collect()
    return [[r.license for r in sorted(got, key=lambda r: r.sentence) if r.doc_id == i] for i in range(len(texts))]


def test_standard_licence_texts(documents):
    texts = [MIT.format(heading="MIT License"), MIT.format(heading="The MIT License (MIT)"), ISC,
             "BSD 3-Clause License\n\nCopyright", "Mozilla Public License Version 2.0\n====", "Apache License\n\nmore"]
    assert licences(documents, *texts) == [["MIT"] * 3, ["MIT"] * 3, ["ISC"] * 2, ["BSD"], ["MPL-2.0"], ["Apache-2.0"]]


def test_notices_wrapped_in_comments(documents):
    lines = ["Redistribution and use in source and binary forms, with or without",
             "modification, are permitted provided that the following conditions are met:"]
    texts = ["\n".join(mark + line for line in lines) for mark in (" * ", "# ", "// ", "    ", "-- ", "\t;; ")]
    assert licences(documents, *texts) == [["BSD"]] * 6
    assert licences(documents, "* released under the MIT license\n* all rights reserved") == [["MIT"]]


def test_alike_licences_are_told_apart(documents):
    notice = ("    This {} is free software{} you can redistribute it and/or modify\n    it under the terms of the GNU {} Public\n"
              "    License as published by the Free Software Foundation{} either version {} of the License, or\n"
              "    (at your option) any later version.\n")
    known = {"GPL-2.0": ("program", ";", "General", ";", "2"), "GPL-3.0": ("program", ":", "General", ",", "3"),
             "LGPL-2.1": ("library", ";", "Lesser General", ";", "2.1"), "LGPL-3.0": ("program", ":", "Lesser General", ",", "3"),
             "AGPL-3.0": ("program", ":", "Affero General", ",", "3")}
    assert licences(documents, *(notice.format(*parts) for parts in known.values())) == [[name] for name in known]
    assert licences(documents, "          GNU GENERAL PUBLIC LICENSE\n             Version 2, June 1991\n\n") == [["GPL-2.0"]]


def test_items_with_a_common_opening(monkeypatch):
    """Runs that many items share change the work, not the result."""
    opening = "Read the following passage and choose the best answer to the question below from these four options:"
    items = [f"{opening} {' '.join(words(i, 12 + i % 30))}" for i in range(120)] + [opening] * 2
    texts = [f"{' '.join(words(500 + i, 30))} {items[i]} {opening}" for i in range(0, 120, 7)] + [opening, f"{opening} {opening} no item"]
    data, bounds = text_bytes(pa.array(texts))
    found = []
    for shared in (10**9, 50, 1):
        monkeypatch.setattr(benchmark_leaks, "SHARED", shared)
        index = benchmark_leaks.LeakIndex(list(range(len(items))), pa.array(items))
        found.append(sorted(index.leaks(benchmark_leaks.templates(data, bounds), 0.6)))
        assert shared > 50 or index.dropped.sum() > 500
    assert found[0] == found[1] == found[2] and len(found[0]) > 18


@pytest.mark.parametrize("text, license", [
    ("SPDX-License-Identifier: MIT", "MIT"), ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("SPDX-License-Identifier: Zlib", None),
    ("This project is licensed under the MIT License - see the LICENSE file for details", "MIT"),
    ("This project is licensed under the Foo License - see the LICENSE file for details", None),
    ("Licensed under the Apache License 2.0", "Apache-2.0"), ("Released under the GPL v3.", "GPL-3.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "EPL-2.0"),
    ("Copyright (c) 2020, A. Nonymous. All rights reserved.\nReleased under the BSD License", "BSD"),
    ("Copyright (c) 2020, A. Nonymous. All rights reserved.", "Proprietary")])
def test_common_short_notices(documents, text, license):
    assert licences(documents, text) == [[license] if license else []]


def test_repeated_vectors_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    vectors = spark.createDataFrame(rows + rows[:12] + rows[:1], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(vectors, vectors["vec_id"] == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(i, i, float(i)) for i in range(1, 11)]
