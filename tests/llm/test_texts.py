"""Tokens, licences, benchmark passages, page texts, url verdicts and scores, on rows made up here."""

from __future__ import annotations

import os
import random
import time
import tracemalloc
from hashlib import sha256
from urllib.parse import urljoin

import pytest

from lakeworks.llm import byte_bpe, classifiers, decontamination, embeddings, licences, main_text, token_counts, url_filter
from lakeworks.llm.embeddings import Features

ODD = [
    None,
    "",
    "a b  c   d\n e \n\n f\t g",
    "<|endoftext|> x <|endoftext|>y",
    "   x",
    "don't we'll 12 345",
    "é à 日本 😀😀 😀",
    "a\x1c b 　 z",
    "ab" * 3000,
    "word, " * 9000,
]


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_token_counts(spark, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for r in token_counts.token_counts(docs, path).collect():
        text = ODD[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
        assert r.over_limit == (r.n_tokens > 1024)


def test_small_chunks_give_the_same_tokens(tokenizers_dir):
    encoder = token_counts.ChunkedEncoder(os.path.join(tokenizers_dir, "byte_bpe_50k.json"), chunk=60, overlap=4)
    texts = [t for t in ODD if t and len(t) < 7000] + ["x<|endoftext|>y " * 30, "!" * 200 + "<|endoftext|>" + "\n" * 150 + "z"]
    for text in texts:
        assert encoder.ids(text) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_byte_bpe_is_exact_and_decodes(spark, tokenizers_dir):
    import tiktoken

    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("abcdeéstin ' \n.,", k=200)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect():
        text = texts[r.doc_id] or ""
        assert list(memoryview(bytes(r.ids)).cast("I")) == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_byte_bpe_searches_each_word_once(tokenizers_dir):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe, searched = byte_bpe.ByteBpe(ranks), []
    search = bpe.encode_piece
    bpe.encode_piece = lambda piece: searched.append(piece) or search(piece)
    for text in ("zyxwvu. zyxwvu, zyxwvu! zyxwvu; zyxwvu", " a b ", "a  b", "a\n b\u2003 c", "a\x1c b \x85 c", "é\u200b “d” \n"):
        assert list(memoryview(bpe.encode(text)).cast("I")) == library.encode_ordinary(text)
    assert searched.count(b" zyxwvu") == 1


def test_training_takes_little_memory():
    rng = random.Random(3)
    words = [f"word{i}" for i in range(2000)]
    texts = [" ".join(rng.sample(words, 200)) for _ in range(1500)]
    tracemalloc.start()
    embeddings.train(texts, [i % 2 for i in range(1500)], Features(), epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6


def test_byte_bpe_remembers_little(tokenizers_dir, monkeypatch):
    import tiktoken

    monkeypatch.setattr(byte_bpe, "BLOCK", 50)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 40)
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe, rng = byte_bpe.ByteBpe(ranks), random.Random(9)
    for _ in range(150):
        # Long texts without spaces, and many short words.
        text = "".join(rng.choices(rng.choice(["日本語中文字漢", "abcdeéstin", "aab", "ab c,d. e"]), k=1500))
        assert list(memoryview(bpe.encode(text)).cast("I")) == library.encode_ordinary(text)
        assert len(bpe.parts) <= 40 and len(bpe.fits) <= 40
        assert max(map(len, bpe.parts), default=0) <= byte_bpe.LONGEST_REMEMBERED


def test_round_trip_digests(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    ids = {r.doc_id: (r.n_tokens, bytes(r.ids)) for r in byte_bpe.encode_documents(docs, path).collect()}
    for r in byte_bpe.round_trips(docs, path).collect():
        text = (ODD[r.doc_id] or "").encode()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (ids[r.doc_id][0], sha256(ids[r.doc_id][1]).hexdigest(), sha256(text).hexdigest())


def test_licences(spark):
    texts = [
        None,
        "",
        "Under the MIT License, or the apache-license. mit license",
        "mit der license",
        licences.NOTICES[3][1],
        "This program is free software, general PUBLIC license",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    found = {r.doc_id: r for r in licences.scan(docs, licences.build_index(docs)).collect()}
    assert [found[i].n_base for i in range(6)] == [0, 0, 3, 0, 0, 1]
    assert (found[2].first_word, found[2].last_word, found[2].base_labels) == (2, 8, "apache,mit")
    assert (found[0].first_word, found[0].n_words, found[0].score) == (None, 0, 0.0)
    assert (found[4].labels, found[4].base_labels, found[4].score) == ("bsd", "", 1.0)
    assert found[5].base_labels == "gpl"


# Opening words of licences and notices, as published.
PUBLISHED = {
    "mit": '''Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software''',
    "apache": '''you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0''',
    "gpl": '''This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or''',
    "bsd": '''Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice''',
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.",
    "lgpl": '''This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; either version 2.1 of the License, or''',
    "agpl": '''This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
        Public License as published by the Free Software Foundation, either version 3 of the License, or''',
    "isc": '''Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.''',
}


def test_published_notices():
    index = licences.LicenceIndex({}, 1000)

    def labels(text):
        return [m.template.label for m in index.matches(licences.words_of(text)) if not m.template.name]

    for label, text in PUBLISHED.items():
        assert labels(text) == labels(f"Copyright 2020 A. Body {text} and so on") == [label]
        assert labels(f"{text} {text}") == [label, label]
    mit = PUBLISHED["mit"]
    assert labels(mit.replace('(the "Software")', "")) == labels(mit.replace("this software", "this software, its fonts")) == ["mit"]
    assert labels(PUBLISHED["isc"].replace("and/or", "and")) == ["isc"]
    assert labels(mit.replace("without restriction", "")) == labels("free of charge, without restriction") == []


def edits_between(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edited_benchmark_passages(spark):
    rng = random.Random(8)

    def word():
        return "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))

    passages = [" ".join(word() for _ in range(30)) for _ in range(20)]
    texts: list[str | None] = [None, "", " ".join(word() for _ in range(500))]
    for p in passages:
        letters = list(p)
        for _ in range(int(len(p) * decontamination.EDIT_SHARE)):
            at = rng.randrange(len(letters))
            letters[at : at + 1] = rng.choice([[], ["z"], [letters[at], "z"]])
        texts.append(f"{word()} {word()} {''.join(letters)} {word()}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(passages), (99, None), (98, "short")], "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i + 3, i) for i in range(20)]
    for r in found:
        there = texts[r.doc_id].encode()[r.start_byte : r.end_byte]
        assert edits_between(passages[r.item_id].encode(), there) == r.edits
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {0, 1, 2}


def test_passages_of_all_lengths_against_a_plain_search():
    rng = random.Random(12)
    for size in [*range(1, 61)] * 4:
        passage = "".join(rng.choices("abcdefgh ij", k=size - 1)) + "k"
        allowed = size // 20
        copy = list(passage)
        for _ in range(rng.randint(0, allowed + 1)):
            at = rng.randrange(len(copy)) if copy else 0
            copy[at : at + 1] = rng.choice(["", "z", copy[at] + "y"]) if copy else ""
        text = "".join(rng.choices("lmnop ", k=90)) + "".join(copy) + "".join(rng.choices("lmnop ", k=50))
        # The fewest edits that make any part of the text into the passage.
        row = [0] * (len(text) + 1)
        for i, letter in enumerate(passage, 1):
            above, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(above[j - 1] + (letter != other), above[j] + 1, row[-1] + 1))
        found = decontamination.PassageIndex([passage, None, " "]).regions(decontamination.folded(text))
        assert [r.edits for r in found if r.item == 0][:1] == [min(row)] * (min(row) <= allowed), (passage, text)


def test_benchmarks_are_searched_in_parts(spark):
    rng = random.Random(13)
    passages = ["".join(rng.choices("abcdefghij", k=rng.randint(6, 90))) for _ in range(40)]
    docs = spark.createDataFrame([(i, f"{'x' * i} {p} y") for i, p in enumerate(passages)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    whole, parts = (sorted(map(tuple, decontamination.find_passages(docs, benchmark, size).collect())) for size in (10**6, 700))
    assert whole == parts and {(i, i) for i in range(40)} <= {row[:2] for row in whole}
    nothing = benchmark.limit(0)
    assert decontamination.find_passages(docs, nothing).count() == decontamination.find_passages(docs.limit(0), benchmark).count() == 0


def test_main_text():
    page = """<html><head><title>t</title></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies and that is the way it is on all of the pages of this site.</div>
    <main><h1>A  headline</h1><p>Fish &amp; chips<br>are <b>good</b></p><aside>More</aside><form>Name</form>
    <p>x &lt; y</p><script>var a = "<p>no</p>";</script><div id="comments"><p>First!</p></div></main><footer>(c)</footer>"""
    assert main_text.main_text(page) == "A headline\nFish & chips are good\nx < y"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p> </p>") == ""


def test_articles_inside_marked_elements():
    story = "<h1>News</h1><p>It was the best of times and it was the worst of times, as they say in the book of that name.</p>"
    text = main_text.main_text(f"<article>{story}</article>")
    assert text.startswith("News\nIt was")
    side = "<aside><article>Read on</article></aside>"
    for page in (
        f'<div class="has-sidebar"><article>{story}</article>{side}</div>',
        f"<form><header>Site</header><main>{story}</main>{side}<footer>(c)</footer></form>",
        f'<main><div class="has-sidebar"><article>{story}</article></div></main>',
        f'<article>{story}</article><div id="comments"><article>First!</article></div>',
        f"<div>{story}</div>{side}",
        f"<html><head><title>t</title><meta name=a><script>'<p>'</script><body>{story}",
        f"<html><head><title>t</title><link rel=a>{story}",
    ):
        assert main_text.main_text(page) == text


STORY = "It was the best of times and it was the worst of times, as they say in the book of that name."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<article><p>{STORY} <span class="promoted">Buy <span>now</span> this</span> End.</p><p>More.</p></article>', f"{STORY} End.\nMore."),
        (f'<article><p>{STORY} <a class="share" href=x>Share</a> End.</p><p>More.</p></article>', f"{STORY} End.\nMore."),
        (f'<article><p>{STORY} <img class="share" src=x>End.</p><p>More.</p></article>', f"{STORY} End.\nMore."),
        (f'<article><p>{STORY}<span class="ad">Buy<p>More.</p></article>', f"{STORY}"),
        (f'<article><p class="ad">Buy<p>{STORY}<p>More.</article>', f"{STORY}\nMore."),
        (f'<article><ul><li class="ad">Buy<li>{STORY}<li>More.</ul></article>', f"{STORY}\nMore."),
        (f"<form><div><h1>News</h1><p>{STORY}</p></div></form>", f"News\n{STORY}"),
        (f"<article><p>Short one.</p><p><a href=x>{STORY}</a></p><p>{STORY}</p></article>", f"Short one.\n{STORY}"),
        (f'<article><p title="a>{STORY}</p><p>More.</p></article>', f"{STORY}\nMore."),
        (f'<article><p title="a > b < c">{STORY}</p>1 < 2 and 3 > 2</article>', f"{STORY}\n1 < 2 and 3 > 2"),
        (f"<p>{STORY}</p><!-- > never closed {STORY}", STORY),
        (f"<p>{STORY}</p><a href=", STORY),
    ],
)
def test_no_article_text_is_lost(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", '<a ">"', '<p title="a>', "<!", '"<a>"', '<a "<a "', "<script ", "<span class=ad>", "<div><b>", "<div></p>", "</div>"])
def test_broken_pages_take_no_longer(part):
    # A tenth of the way, so that work that grows with the square would show.
    times = []
    for size in (50_000, 500_000):
        start = time.process_time()
        main_text.main_text(part * (size // len(part)))
        times.append(time.process_time() - start)
    assert times[1] < 30 * times[0] + 0.5


def test_text_without_known_stop_words():
    russian = "Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему, писал Толстой."
    link = "<p><a href=x>Читать также</a></p>"
    for page in ("<article>{}</article>", "<div>{}</div>"):
        assert main_text.main_text(page.format(f"<p>{russian}</p>{link}<p>{russian}</p>")) == f"{russian}\n{russian}"
    assert main_text.main_text(f"<article><p>短い文。</p>{link}<p>次の文。</p></article>") == "短い文。\n次の文。"


def test_url_verdicts(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "https://EN.example.net/en/1?x", ""),
        (2, "http://a.net/x", None),
        (3, "http://example.com/de/5", ""),
        (4, "http://mirror.io/a", link.format("http://example.com/de/5")),
        (5, "http://notnet/a", ""),
        (6, None, "x"),
        (7, "no scheme", ""),
        (8, "http://q.org/fr/1", link.format("http://a.net/x")),
        (9, "http://mirror.io/b", link.format("http://q.org/fr/1")),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == ("en.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("a.net", "/x", "net/", "block")
    assert found[3][2:] == ("example.com/de/", "block")
    assert found[4][2:] == (None, "block")
    assert found[5][2:] == (None, "allow")
    assert found[6] == found[7] == ("", "", None, "allow")
    assert found[8][2:] == ("org/fr/", "allow")
    assert found[9][2:] == (None, "allow")


def test_links_to_addresses_that_are_no_pages(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        ("http://mirror.io/1", "http://foo.net/", "block"),
        ("http://mirror.io/2", "http://foo.net", "block"),
        ("http://mirror.io/3", "http://example.com/de/", "block"),
        ("http://mirror.io/4", "/de/x", "allow"),
        ("http://example.com/5", "/de/x", "block"),
        ("http://example.com/6/a?b", "../de/", "block"),
        ("http://example.com", "de/x?y=/../z", "block"),
        ("https://mirror.io/8", "//example.com/de/y", "block"),
        ("http://mirror.io/9", "mailto:a@foo.net", "allow"),
        ("http://mirror.io/10", "/login?next=http://foo.net/", "allow"),
        ("http://mirror.io/11", "?page=2", "allow"),
    ]
    pages = spark.createDataFrame([(i, url, refresh.format(link)) for i, (url, link, _) in enumerate(rows)], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_pages(pages).collect()}
    assert [found[i] for i in range(len(rows))] == [verdict for *_, verdict in rows]
    links = ("a", "./a", "../a", "../../../a", "..", "/x/./y/../z?q#f", "#top", "?q")
    shown = spark.createDataFrame([("http://h.io/b/c/d?e", link) for link in links], "url string, link string")
    assert [r[0] for r in shown.select(url_filter.resolved(shown["link"], shown["url"])).collect()] == [
        urljoin("http://h.io/b/c/d?e", link) if link != "#top" else "http://h.io/b/c/d?e" for link in links
    ]


def test_classifier_on_held_out_texts_with_new_words(spark):
    rng = random.Random(1)

    def word():
        return "".join(rng.choices(["ta", "mi", "ro", "ne", "sul"], k=3))

    rows, labels = [(0, None), (1, "")], []
    for i in range(2, 602):
        bad = i % 3 == 0
        words = [word() for _ in range(30)] + [f"grobble{word()}" for _ in range(2 * bad)]
        rows.append((i, " ".join(rng.sample(words, len(words)))))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marked = spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, toxic int")
    fold = classifiers.remainder(docs["doc_id"], 5)
    model = classifiers.fit(
        docs, marked, "toxic", classifiers.TOXICITY_FEATURES, classifiers.remainder(marked["doc_id"], 5) != 0, training=classifiers.TOXICITY_TRAINING
    )
    scores = docs.select("doc_id", classifiers.score_column(model, docs["text"]).alias("score"), (fold == 0).alias("held")).collect()
    held = [r for r in scores if r.held and r.doc_id > 1]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in scores)
    nothing = classifiers.fit(docs, marked.limit(0), "toxic", Features(), marked["doc_id"] > 0)
    assert nothing.score("any text", {"any": 0.0, "text": 0.0}) == 0.5
