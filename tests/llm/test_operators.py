"""Each corpus operator against a plain computation on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
import zstandard
from pyspark.sql import functions as F

from gridcast.llm import chat, decontaminate, extract, hashing, html_samples, mixing, neardup, pii, quality, queries, repeats, scoring, segment, suffixes, urlrules

SCHEMA = "doc_id long, text string, source string, frequent string, host string, words string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ba", "ti", "ro", "ne", "lu", "shi"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Plain texts, a copy, a near copy, a shared passage, and null, empty, blank, repeated and odd rows."""
    rng = random.Random(5)
    texts = [sentence(rng, 80) + "\n" + sentence(rng, 20) for _ in range(12)]
    texts += [texts[0], texts[1] + " end", sentence(rng, 30) + " " + texts[2][50:200], None, "", " \n ", "x" * 3000, "é漢🙂 " * 60, "same " * 90]
    out = [(i, t, "a" if i % 3 else None, "x", "y", "z") for i, t in enumerate(texts)]
    return [*out, out[3], (None, "no id here", "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_a_plain_count(docs, rows, empty):
    got = Counter((r.doc_id, r.n_words, r.n_repeat_words, r.n_dup_lines, r.base_failed) for r in quality.judge_quality(docs).collect())
    want = Counter()
    for i, text, *_ in rows:
        words = (text or "").split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if seen[w] > 1 for d in range(3)}
        want[i, len(words), len(covered), 0, len(words) < 50 or 2 * len(covered) > len(words)] += 1
    assert got == want
    assert quality.judge_quality(empty).count() == 0
    assert quality.keep_good(docs).columns == docs.columns


def test_lines_of_most_documents_go_and_depleted_documents_are_rejected(spark):
    rng = random.Random(1)
    menu = "home " * 60
    made = [(i, f"{menu}\n{sentence(rng, 70)}", "h") for i in range(30)] + [(30, menu + "\nhello", "h")]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()}
    assert menu in got[0].clean_text and menu not in got[7].clean_text
    assert not got[30].kept


def test_frequent_lines_go_from_large_hosts_too_and_clean_documents_stay(spark):
    rng = random.Random(3)
    licence = "all rights reserved " * 30
    clean = [(i, f"{sentence(rng, 60)}\n{'thank you' if i % 50 == 0 else 'bye ' + sentence(rng, 3)}", "h") for i in range(900)]
    made = clean + [(1000 + i, f"{licence}\n{sentence(rng, 20)}", "h") for i in range(40)]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()}
    assert all(licence not in got[1000 + i].clean_text and got[1000 + i].n_words_left == 20 for i in range(1, 40))
    assert all(got[i].clean_text == text and got[i].kept for i, text, _ in clean)


def test_url_rules_prefer_the_longest_and_fit_subdomains(spark):
    urls = ["http://a.b.org/x", "https://B.org/no/1?q", "ftp://xb.org", None, "b.org/no", "http://b.org/no/1#/yes", "://b.org/no/1"]
    rules = spark.createDataFrame([("b.org", "/no", "block"), ("org", "/", "allow"), ("b.org", "/no/1", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    got = sorted((r.page_id, r.rule, r.verdict) for r in urlrules.judge_urls(pages, rules, default="none").collect() if r.rule)
    assert got == [(0, "org/", "allow"), (0, "org/", "allow"), (1, "b.org/no/1", "allow"), (5, "b.org/no/1", "allow"), (6, "b.org/no/1", "allow")]
    assert urlrules.judge_urls(pages, rules).count() == 8


def test_fingerprint_groups_match_all_pairs(docs, rows, empty, spark):
    prints = [(i, neardup.simhash(t, 3)) for i, t, *_ in rows if i is not None]
    root = {i: i for i, _ in prints}
    for _ in prints:
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect() if r.doc_id is not None}
    assert got == root
    assert neardup.near_duplicates(empty).count() == 0


def test_covering_links_every_pair_within_two_bits(spark):
    rng = random.Random(2)
    made = [rng.getrandbits(64) for _ in range(40)]
    made += [x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for x in made for _ in range(3)]
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in set(made)]
    links = {frozenset((r.a % 2**64, r.b % 2**64)) for r in neardup.fingerprint_links(spark.createDataFrame(signed, "fp long")).collect()}
    assert all(max((a ^ b).bit_count() for a in x for b in x) <= 2 for x in links)
    group = {x: {x} for x in made}
    for a, b in links:
        joined = group[a] | group[b]
        for x in joined:
            group[x] = joined
    assert all(b in group[a] for a in made for b in made if (a ^ b).bit_count() <= 2)


def test_personal_data_positions_and_redaction(spark):
    text = "🙂 mail a.b@c-d.org, a@b.c_d@e.f; call +31 (20) 555-0100 from 10.0.0.300 or 10.0.0.3, card 4111 1111 1111 1111."
    found = pii.personal_data(spark.createDataFrame([(1, text), (2, None), (3, "7" * 30000)], "doc_id long, text string"))
    got = {r.doc_id: r for r in found.collect()}
    assert [text[s.start : s.end] for k in pii.KINDS for s in got[1][k]] == [
        "a.b@c-d.org", "a@b.c", "_d@e.f", "10.0.0.3", "4111 1111 1111 1111", "+31 (20) 555-0100"
    ]
    assert not any(got[i][k] for i in (2, 3) for k in pii.KINDS)
    clean = pii.redact(spark.createDataFrame([(1, "x", text)], "doc_id long, context string, text string")).first()
    assert clean.context == "x" and "[CARD]." in clean.text and "@" not in clean.text


def test_contexts_reveal_unseen_identifiers(spark):
    made = [(i, f"my passport number 10.0.0.{i} ok") for i in range(20)] + [(99, "my passport number XK12345678 ok"), (98, "the room XK99999999 ok")]
    got = {r.doc_id: r.context for r in pii.personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert [s.value for s in got[99]] == ["XK12345678"] and not got[98]


def test_revealed_identifiers_induce_new_contexts(spark):
    # All identifiers are made up for the test.
    made = [(i, f"my passport number 10.0.0.{i} ok") for i in range(20)]
    made += [(100 + i, f"my passport number XK100{i:03} ok, her travel document XK100{i:03} ok") for i in range(20)]
    made += [(200, "her travel document ZZ777777 ok"), (201, "his garden gnome ZZ888888 ok")]
    got = {r.doc_id: [s.value for s in r.context] for r in pii.personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert got[200] == ["ZZ777777"] and got[201] == [] and got[103] == ["XK100003", "XK100003"]


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    def luhn(digits: str) -> bool:
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    def digits(v: str) -> str:
        return re.sub("[^0-9]", "", v)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text) if good(m[0])] for k, (p, good) in kinds.items()}


def test_personal_data_matches_the_plain_patterns_in_mixed_and_very_long_texts(spark):
    # All personal data is made up for the test.
    rng = random.Random(12)
    parts = ["a.b@c.d-e", "x@y", "@", "10.0.0.1", "10.0.0.999", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111", "+31 (20) 555-0100", "+1", "é🙂", "AB123456", " ", ", ", "\n", ".", "-", "7"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    made.append("".join(f"10.0.{i % 256}.{i % 199} GET /page{i % 977}x{i} 200\n" for i in range(33_000)))
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(8)
    began = time.monotonic()
    found = pii.personal_data(table)
    got = {r.doc_id: r for r in found.withColumn("clean", pii.redacted(F.col("text"), {k: F.col(k) for k in pii.KINDS})).collect()}
    assert len(made[-1]) > 1_000_000 and time.monotonic() - began < 90
    for i, text in enumerate(made):
        want = plain_spans(text)
        assert {k: [(s.start, s.end) for s in got[i][k]] for k in pii.KINDS} == want
        clean, at = [], 0
        for start, end, kind in sorted((*s, k.upper()) for k, spans in want.items() for s in spans):
            if start >= at:
                clean += [text[at:start], f"[{kind}]"]
                at = end
        assert got[i].clean == "".join(clean) + text[at:]


def test_free_identifiers_overlap_no_fixed_find(spark):
    def span(s: int, e: int) -> tuple:
        return (s, e, "v", "")

    rng = random.Random(13)
    made = []
    for i in range(200):
        cuts = sorted(rng.sample(range(900), 40))
        others = [span(a, b) for a, b in zip(cuts[::2], cuts[1::2], strict=True)]
        made.append((i, others, [span(a, a + rng.randint(1, 60)) for a in rng.sample(range(900), rng.randint(0, 12))]))
    table = spark.createDataFrame(made, f"i int, others {pii.SPANS}, base {pii.SPANS}")
    got = {r.i: [tuple(s) for s in r.free] for r in table.select("i", pii.apart(F.col("others"), F.col("base")).alias("free")).collect()}
    assert got == {i: [o for o in others if not any(o[0] < b[1] and o[1] > b[0] for b in base)] for i, others, base in made}


def test_a_cue_after_changing_words_reveals_identifiers(spark):
    # All identifiers are made up for the test.
    before = ["her", "office", "call", "his", "new", "old", "home", "work"]
    made = [(i, f"{w} phone +31 20 555 01{i:02} ok") for i, w in enumerate(before)]
    made += [(98, "my phone 020-5550199 ok"), (99, "phone 020-5550198"), (97, "my room 020-5550197 ok")]
    got = {r.doc_id: [s.value for s in r.context] for r in pii.personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert {i: v for i, v in got.items() if v} == {98: ["020-5550199"], 99: ["020-5550198"]}


def test_chat_windows_keep_budget_and_give_every_turn_once(spark):
    rng = random.Random(3)
    turns = [(1, 0, "system", "be kind")] + [(1, i, ("user", "assistant")[i % 2], f"{i} </s> \\ <|end|> " + sentence(rng, rng.randint(0, 30))) for i in range(1, 60)]
    turns += [(2, 0, "assistant", None), (None, None, None, "lost"), (3, 1, "assistant", "b"), (3, 1, "assistant", "b")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = [w for w in chat.chat_windows(table, 120, 40).collect() if w.conv_id == 1]
    assert len(windows) > 5 and sum(w.n_turns for w in windows) == 60
    assert all("be kind" in w.text for w in windows) and any(w.n_repeated > 1 for w in windows)
    got = {r.conv_id: r for r in chat.conversation_digests(table, 120, 40).collect()}
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in turns[:60]).encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256("".join(t for _, _, r, t in turns[:60] if r == "assistant").encode()).hexdigest()
    assert got[3].loss_chars == 2 and got[None].n_turns == 1


@pytest.mark.parametrize(("budget", "history"), [(120, 40), (200, 150), (60, 20)])
def test_no_window_of_several_turns_exceeds_its_budget(spark, budget, history):
    rng = random.Random(budget)
    turns = [(c, i, "system" if i == 0 else ("user", "assistant")[i % 2], sentence(rng, rng.randint(0, 45 if i else 20 * c))) for c in range(6) for i in range(80)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), budget, history)
    read = windows.select("conv_id", "n_turns", "n_repeated", F.transform(chat.read_turns(F.col("text")), lambda t: F.struct(t["role"].alias("role"), chat.turn_tokens(t["text"]).alias("n"))).alias("turns"))
    rows = read.collect()
    assert sum(r.n_turns for r in rows) == len(turns) and any(r.n_repeated > 1 for r in rows)
    for r in rows:
        others = [t.n for t in r.turns if t.role != "system"]
        assert len(others) <= 1 or sum(t.n for t in r.turns) <= budget


def test_the_decoded_labelling_is_the_best_of_all():
    rng = random.Random(9)
    page = html_samples.labelled_pages(1)[0]
    found = extract.blocks(page)[:10]
    names = sorted({f for b in found for f in b.features} | {"bias", "pair 00", "pair 01", "pair 10", "pair 11"})
    for _ in range(20):
        model = {f: rng.gauss(0, 1) for f in names}

        def score(labels: tuple) -> float:
            own = sum(model[f] for b, x in zip(found, labels, strict=True) if x for f in ["bias", *b.features])
            return own + sum(model[f"pair {a}{b}"] for a, b in pairwise(labels))

        # Blocks with equal features make ties, so scores are compared.
        assert math.isclose(score(tuple(map(int, extract.decode(model, found)))), max(map(score, product((0, 1), repeat=len(found)))), abs_tol=1e-9)


def test_page_extraction_on_site_styles_held_out_of_training(spark):
    pages = html_samples.labelled_pages()
    right = total = 0
    for part in range(3):
        model = extract.fit([p for i, p in enumerate(pages) if i % 3 != part])
        for page in pages[part::3]:
            found = extract.blocks(page)
            right += sum(b.main == x for b, x in zip(found, extract.decode(model, found), strict=True))
            total += len(found)
    assert right / total > 0.97
    html = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Three <b>four</b></article><script>x='<p>'</script><footer>© us</footer>"
    table = spark.createDataFrame([(1, "u", html), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    assert [r.text for r in extract.extract_pages(table).orderBy("page_id").collect()] == ["A & B\nOne two.\nThree four", "", ""]


def test_articles_without_telling_tags_are_kept_and_notices_inside_articles_go():
    model = extract.fit(html_samples.labelled_pages())
    boats, cape = "Three boats left the port at dawn, and two of them came back by night.", "The third was seen near the cape."
    assert extract.main_text(model, f"{boats} {cape}") == f"{boats} {cape}"
    assert extract.main_text(model, f"<nav><a href=/>Home</a></nav><div>{boats}</div><footer>&copy; us</footer>") == boats
    notice = "<div class='gdpr-consent'><p>We value your privacy and use cookies.</p></div>"
    assert extract.main_text(model, f"<article><p>{boats}</p>{notice}<p>{cape}</p></article>") == f"{boats}\n{cape}"
    assert extract.main_text(model, f"<article><p><a href=/x title=don't>{boats}</a></p><p>{cape}</p></article>") == f"{boats}\n{cape}"


@pytest.mark.parametrize("part", ["<p ", '<a href="x ', "<b>x", "<div class=q>x", "<i><u></b>", "<script ", "</script ", "<a b='", "<!-", "<"])
def test_broken_markup_takes_linear_time(part):
    model = extract.fit(html_samples.labelled_pages(10), epochs=1)
    began = time.monotonic()
    extract.main_text(model, part * (1_000_000 // len(part)))
    assert time.monotonic() - began < 15


def test_edited_benchmark_items_are_found_and_others_left(spark, docs, empty):
    rng = random.Random(4)
    items = [(i, sentence(rng, 40)) for i in range(5)] + [(8, None), (9, "")]
    edited = items[1][1].split()
    edited[7::9] = ["new"] * len(edited[7::9])
    made = docs.select("doc_id", "text").union(spark.createDataFrame([(100, sentence(rng, 50) + " " + " ".join(edited).upper() + "."), (101, items[2][1])], "doc_id long, text string"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(made, bench).collect()} == {(100, 1), (101, 2)}
    assert decontaminate.find_leaks(empty, bench).count() == 0


def test_heavily_edited_benchmark_items_are_found_beside_whole_copies(spark):
    rng = random.Random(7)
    items = [(i, sentence(rng, 41)) for i in range(30)]
    made = [(1000 + i, sentence(rng, 30) + " " + text) for i, text in items]
    for every in (3, 4, 5):
        for i, text in items:
            edited = text.split()
            edited[every - 1 :: every] = [f"new{k}" for k in range(len(edited[every - 1 :: every]))]
            made.append((100 * every + i, sentence(rng, 30) + " " + " ".join(edited)))
    # A foreign word after every word costs half the score.
    made += [(600 + i, " x ".join(text.split())) for i, text in items]
    found = decontaminate.find_leaks(spark.createDataFrame(made, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(base + i, i) for base in (300, 400, 500, 600, 1000) for i, _ in items}


def test_every_copy_that_scores_enough_holds_a_seed():
    rng = random.Random(8)
    for _ in range(3000):
        item = [f"w{k}" for k in range(rng.randint(3, 14))]
        rate = rng.random()
        copy = [w for word in item for w in rng.choice([[word, "x"], ["x"], []] if rng.random() < rate else [[word]])]
        text = " ".join(copy)
        seeds = decontaminate.Seeds([1], [" ".join(item)], 0.5)
        hashes, _ = decontaminate.words([text])
        score = decontaminate.align(seeds.items[0], hashes)[0] / len(item) if len(hashes) else 0
        seeds.drop_common({int(k): 1 for k in decontaminate.pairs(hashes)} if len(hashes) > 1 else {})
        assert (score >= 0.5) == bool(list(decontaminate._aligned(seeds, [text], 0.5))), (item, copy)


def test_large_ids_keep_their_digits_beside_a_null_id(spark):
    rng = random.Random(10)
    made = [(2**60 + i, sentence(rng, 60)) for i in range(4)] + [(None, sentence(rng, 60))]
    table = spark.createDataFrame(made, "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, made[1][1])], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.find_leaks(table, items).collect()] == [2**60 + 1]
    ids = {i for i, _ in made}
    assert {r.doc_id for r in repeats.remove_repeats(table).collect()} == {r.doc_id for r in scoring.score_documents(table).collect()} == ids


def test_suffixes_are_sorted_and_equal_ones_marked():
    rng = random.Random(6)
    data = "".join(rng.choice(["ab" * 20, "abab" * 9 + "c", "b", "a" * 30]) for _ in range(200)).encode()
    starts = np.arange(len(data) - 50)
    order, new = suffixes.sort_suffixes(np.frombuffer(data, np.uint8), starts, 50)
    strings = [data[s : s + 50] for s in starts[order]]
    assert strings == sorted(strings)
    assert new.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]


def test_repeated_strings_go_from_later_documents(docs, rows, empty):
    seen: set[bytes] = set()
    want = {}
    for i, text, *_ in sorted((r for r in set(rows) if r[0] is not None), key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        own = [raw[k : k + 50] for k in range(len(raw) - 49)]
        for k, w in enumerate(own):
            if w in seen:
                gone[k : k + 50] = True
        seen |= set(own)
        want[i] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect() if r.doc_id is not None} == want
    assert repeats.remove_repeats(empty).count() == 0


def test_segmentations_are_distinct_and_decode_exactly(spark, docs, rows, empty):
    pieces = [(p, i + 256, -1.0 - i / 9) for i, p in enumerate(["▁", "b", "a", "ba", "▁ba", "ti", "t", "i", "▁▁", "same", "s", "m", "e"])]
    vocabulary = segment.Vocabulary(pieces, list(range(256)), 300)
    got = segment.decode(segment.encode_samples(docs, vocabulary, k=3), vocabulary).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert all(r.text == texts[r.doc_id] for r in got)
    one = [tuple(r.pieces) for r in got if r.doc_id == 1]
    assert len(one) == len(set(one)) == 3
    assert segment.encode_samples(empty, vocabulary).count() == 0


def test_the_segmentation_query_decodes_every_row(spark, docs, tmp_path, monkeypatch):
    pieces = [(p, i + 256, -1.0 - i / 9) for i, p in enumerate(["▁", "b", "a", "ba", "▁ba", "ti"])]
    vocabulary = segment.Vocabulary(pieces, list(range(256)), 300)
    monkeypatch.setattr(segment.Vocabulary, "load", lambda: vocabulary)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_segmentations(spark, str(tmp_path)).collect()
    assert len(got) >= docs.count() and all(r.exact for r in got)
    # A vocabulary that decodes one piece wrongly shows.
    right = vocabulary.bytes_of()
    monkeypatch.setattr(segment.Vocabulary, "bytes_of", lambda self: [*right[:258], b"?", *right[259:]])
    wrong = queries.document_segmentations(spark, str(tmp_path)).collect()
    assert all(r.exact == (258 not in r.pieces) for r in wrong) and not all(r.exact for r in wrong)


def test_sampled_segmentations_follow_their_probabilities():
    pieces = [("▁a", 0, math.log(0.5)), ("a", 1, math.log(0.2)), ("▁", 2, math.log(0.2)), ("▁aa", 3, math.log(0.1))]
    lattices = segment.Lattices(segment.Vocabulary(pieces, list(range(4, 260)), 260))
    chunks = segment.split("aa")
    lattices.add(set(chunks))
    first = Counter(tuple(segment.sample(lattices, [chunks], 2, [s])[0][0][0].tolist()) for s in range(4000))
    weights = {(0, 1): 0.1, (3,): 0.1, (2, 1, 1): 0.008}
    assert all(abs(first[k] / 4000 - w / 0.208) < 0.03 for k, w in weights.items())


def test_rare_chunks_of_a_text_are_not_kept():
    lattices = segment.Lattices(segment.Vocabulary([(c, i, -3.0) for i, c in enumerate("▁abcdefghij")], list(range(11, 267)), 267))
    words = ["".join("abcdefghij"[int(d)] for d in f"{n:05}") for n in range(20_000)]
    for a in range(0, len(words), 1000):
        lattices.add({"▁often", *words[a : a + 1000]})
    assert lattices.nodes < 10_000 and len(lattices.start) == 1001
    assert segment.sample(lattices, [["▁often", words[-1]]], 1, [3])[0][0][0].size == 11


def test_all_bits_of_a_code_are_listed_once_node_after_node():
    text = b"a bad cab, a faded cafe"
    nodes, bits = code = mixing.prefix_code(np.bincount(np.frombuffer(text, np.uint8), minlength=256))
    data, places = mixing.join([text])
    at, size, bit, _ = mixing.bit_events(data, places, mixing.by_code(code))
    found = sorted(zip(at.tolist(), np.repeat(np.arange(256), size).tolist(), bit.tolist(), strict=True))
    wanted = [(i, n, b) for i, byte in enumerate([*text, 0]) for n, b in zip(nodes[:, byte].tolist(), bits[:, byte].tolist(), strict=True) if n >= 0]
    assert found == sorted(wanted)


def test_word_scores_match_a_plain_count_and_the_mixer_beats_uniform_bytes(docs, rows, empty):
    def tokens(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, *_ in rows if i is not None} | {None: False}
    seen = Counter(t for i, text, *_ in rows if not held[i] for t in tokens(text))
    base = sum(seen.values()) + len(seen) + 1
    got = {r.doc_id: r for r in scoring.score_documents(docs).collect()}
    for i, text, *_ in rows:
        want = sum(math.log10((seen[t] + 1) / base) for t in tokens(text))
        assert got[i].held_out == held[i] and math.isclose(got[i].base_score, want, rel_tol=1e-9)
    assert got[1].score > -len(rows[1][1]) * math.log10(256)
    assert scoring.score_documents(empty).count() == 0


def test_every_training_text_shapes_the_text_model(spark):
    # Made up for the test: each text repeats one letter, so leaving any out changes how long the codes are.
    texts = [chr(97 + i % 26) * (1 + i) for i in range(600)]
    found = scoring.fit_mixer(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    wanted = mixing.prefix_code(np.bincount(np.frombuffer("\0".join([*texts, ""]).encode(), np.uint8), minlength=256))
    assert all(np.array_equal(a, b) for a, b in zip(found.code, wanted, strict=True))
    parts = [[t.encode() for t in texts[a : a + 300]] for a in (0, 300)]
    odds = mixing.without_one(mixing.count_bits(iter(parts), wanted).reshape(-1, 2))
    lessons = sum(mixing.learn(iter([part]), wanted, odds) for part in parts)
    lengths = (wanted[0] >= 0).sum(axis=0)
    assert lessons[:256].sum() == sum(lengths[list(t.encode())].sum() + lengths[0] for t in texts)


def test_a_bucket_of_repeats_takes_bounded_memory():
    rng = np.random.default_rng(5)
    # Random letters made up for the test; every second text holds a part of the one before it.
    texts = ["".join(map(chr, rng.integers(97, 123, 100_000))) for _ in range(60)]
    texts[1::2] = [t[:60_000] + before[:40_000] for t, before in zip(texts[1::2], texts[::2], strict=True)]
    parts = pd.concat(repeats._split(iter([pd.DataFrame({"id": range(60), "text": texts})]), 50, 1))
    part = parts[parts["bucket"] == 0].reset_index(drop=True)
    held = sum(np.frombuffer(zstandard.decompress(b), np.int32).sum() for b in part["sizes"])
    tracemalloc.start()
    found = repeats._covered(part, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * held, peak / held
    assert set(found["id"]) == set(range(1, 60, 2))
    pd.testing.assert_frame_equal(found, repeats._covered(part, 50, most=70_000))


def test_window_hashes_tell_windows_apart_in_little_memory():
    # Random letters made up for the test.
    data = np.random.default_rng(4).integers(97, 99, 200_000).astype(np.uint8)
    found = hashing.window_hashes(data, 10)
    windows = [data[i : i + 10].tobytes() for i in range(len(data) - 9)]
    assert len(found) == len(windows) and len(set(found.tolist())) == len(set(windows)) == len(set(zip(windows, found.tolist(), strict=True)))
    assert [len(hashing.window_hashes(data[:n], 10)) for n in (0, 8, 9, 10, 11)] == [0, 0, 0, 1, 2]
    tracemalloc.start()
    hashing.window_hashes(data, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 * len(data), peak / len(data)


def test_all_pieces_are_found():
    # Random letters made up for the test.
    rng = random.Random(3)
    pieces = sorted({"".join(rng.choices("ab\u2581é😀", k=rng.randint(1, 5))) for _ in range(300)})
    text = "".join(rng.choices("abc\u2581é😀", k=500))
    starts, found = segment.Finder(pieces).find(segment._code_points(text), len(text) - np.arange(len(text)))
    wanted = {(i, k) for k, p in enumerate(pieces) for i in range(len(text)) if text.startswith(p, i)}
    assert len(starts) == len(wanted) and set(zip(starts.tolist(), found.tolist(), strict=True)) == wanted
