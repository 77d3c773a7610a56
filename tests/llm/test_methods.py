"""The methods inside the operators, on made-up cases."""

import io
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ratewise.llm import decontamination, html_text, license_scan, packing, quality_rules, secret_scan, web_archives
from ratewise.llm.components import connected_components


def test_main_text_leaves_boilerplate_out():
    page = """<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies, ok?</div>
      <article><header><h1>Title &amp; more</h1></header><p>First,   <b>bold</b> one<p>Second<br>line</p><script>if (1<2) {}</script>
      <div class="comments"><p>Nice, great, good</p></div></article><aside>Side</aside><form>Name</form><footer>End</footer>"""
    assert html_text.main_text(page) == "Title & more\n\nFirst, bold one\n\nSecond line"
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""


def test_class_names_never_cost_the_article():
    text = "One sentence, with a comma, of a longer text."
    long = f"<p>{text}</p>" * 3
    whole = "\n\n".join([text] * 3)
    for start, end in (('<div class="content has-sidebar">', "</div>"), ('<article class="post tag-search">', "</article>"), ("<article class=search>", "</article>"),
                       ('<div class="sidebar"><article>', "</article></div>"), ('<div id="menu"><x-page class="related">', "</x-page></div>")):
        assert html_text.main_text(f'<div class="main-menu">Menu</div>{start}{long}{end}') == whole
    comments = f'<div class="comments-area"><article class="comment">{long}</article></div>'
    assert html_text.main_text(f"<article><p>Short.</p>{comments}</article>") == html_text.main_text(f"<div><p>Short.</p></div>{comments}") == "Short."


def test_short_sections_beside_the_main_one_are_kept():
    long = "<section>" + "<p>One sentence, with a comma, of a longer text.</p>" * 10 + "</section>"
    page = f"""<div>Loose words{long}<section><p>The end.</p></section><ul><li>a<li>b<li>c</ul><blockquote>Quote</blockquote>
      <table><tr><td>1<td>2</table><div><a href=x>Next page</a></div><div class="share">Share</div></div><div>Below</div>"""
    found = html_text.main_text(page).split("\n\n")
    assert (found[0], found[11:]) == ("Loose words", ["The end.", "a", "b", "c", "Quote", "1", "2", "Below"])


def test_text_after_icons_and_custom_elements_is_kept():
    page = '<p>One <svg class="a>b" width="1"/> two</p><object-viewer>three</object-viewer><select-box>four</select-box><p>five<svg><text>x</text></svg><svg/> six</p>'
    assert html_text.main_text(page) == "One two\n\nthreefour\n\nfive six"


def test_substituted_passages_are_found():
    words = [f"w{i}" for i in range(40)]
    block = decontamination.Block([7], [" ".join(words)])
    changed = ["x" if i % 7 == 3 else w for i, w in enumerate(words)]
    look = lambda *texts: block.overlaps(*decontamination.hash_words(*decontamination.text_buffer(pa.array(texts, pa.string()))))
    assert look("a b " + " ".join(changed), "w1 w2 w3 w4 w5", None) == [[(7, 33, 2)], [], []]  # up to the last substitution


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 if i < 31 else 100 for i in (*range(31), *range(100, 120))}


def test_plan_uses_every_piece_within_few_sequences():
    rng = np.random.default_rng(5)
    pieces = dict(zip(*(x.tolist() for x in np.unique(rng.integers(1, 65, 5000), return_counts=True))))
    plan = packing.make_plan(pieces, 64)
    lengths = np.repeat(list(pieces), list(pieces.values()))
    ranks = np.concatenate([np.arange(n) for n in pieces.values()])
    sequence, offset = packing.place_pieces(plan, lengths, ranks)
    filled = np.zeros((plan.sequences, 64), int)
    for s, o, n in zip(sequence, offset, lengths):
        filled[s, o:o + n] += 1
    assert filled.max() == 1 and plan.sequences <= 1.02 * lengths.sum() / 64


def test_rules_separate_bad_texts():
    rng = np.random.default_rng(1)
    x = rng.random((900, 2))
    bad = ((x[:, 0] > 0.8) & (x[:, 1] > 0.3)).astype(float)
    rules = quality_rules.learn_rules(x, bad, ["a", "b"])
    hit = np.any([quality_rules.covers(r, x, ["a", "b"]) for r in rules], axis=0)
    assert (hit == (bad == 1)).mean() > 0.97


def test_random_strings_stand_out(spark):
    plain = [("someOrdinaryName".lower() + w, False) for w in ("value", "counter", "reader", "writer")] * 20
    model = secret_scan.fit_randomness(spark.createDataFrame(plain + [("aZ9kQ2xT7bLp", True)], "value string, is_secret boolean"), "value")
    # All tokens are made up for this test.
    texts = spark.createDataFrame([("key x9Kq27ZtLw3Vb8RmYp5D end",), ("some_ordinary_name_reader_value_1 end",), ("id 1234567890123456789-x9KqZtLwVb8RmYp5DhJc end",),
                                   ("key xKqZtLwVbRmYpDhJcGfW end",), ("key x9KqZtLw3VbR end",), ("someordinaryname end",)], "text string")
    found = secret_scan.find_secrets(texts, "text", model)
    shown = found.select(secret_scan.span_text(F.col("secrets")), secret_scan.redact(F.col("text"), F.col("secrets"))).collect()
    assert [tuple(r) for r in shown] == [
        ("random:4:24", "key [secret] end"), ("", "some_ordinary_name_reader_value_1 end"), ("hex:3:22,random:3:43", "id [secret] end"),
        ("random:4:24", "key [secret] end"), ("random:4:16", "key [secret] end"), ("", "someordinaryname end")]


def test_license_texts_are_known_without_their_names(spark):
    forms = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that:
      1. Redistributions of source code must retain the above notice. 2. Redistributions in binary form must reproduce it in the
      documentation and/or other materials provided with the distribution. """
    end = "THIS SOFTWARE IS PROVIDED BY THE AUTHOR"
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    fsf = "redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation; either version {} of the License"
    texts = {
        "mit": "// Permission is hereby granted, free of charge, to any person obtaining\n// a copy of this software and associated documentation files",
        "bsd": forms[:60], "bsd-2-clause": forms + end, "bsd-3-clause": forms + "3. Neither the name of X nor the names of its contributors may be used to endorse or promote products. " + end,
        "isc": fee + ", provided that the above copyright notice and this permission notice appear in all copies.", "0bsd": fee + '. THE SOFTWARE IS PROVIDED "AS IS"',
        "zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications", "gpl-2": fsf.format("", 2),
        "lgpl-2.1": fsf.format("Lesser ", 2.1), "agpl-3": fsf.format("Affero ", 3),
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "": "The river may be used without permission."}
    found = license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "label string, text string"), "label", "text")
    assert {r.label: r.labels for r in found.collect()} == {label: label for label in texts}


def test_zip_directory_of_large_packages(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # writes ZIP64 fields for a small package
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as z:
        z.writestr("a", b"0123456789abcdef")
        z.writestr("b", b"second member, stored")
    file = pa.BufferReader(raw.getvalue())
    found = web_archives.find_members(file)
    assert {k: file.read_at(n, at) for k, (at, n) in found.items()} == {"a": b"0123456789abcdef", "b": b"second member, stored"}
