"""Infilling, the filter audit and page extraction, against plain versions of the same rules on small tables."""

from __future__ import annotations

import hashlib
import html
import random
import re
from itertools import permutations

import pytest
from conftest import tables_dir

from ridelog.llm import filter_audit, infilling, jobs, wrappers
from ridelog.llm.page_parts import parse_page

# -- infilling --------------------------------------------------------------------

# Nulls, blanks, markers, cut markers, accents, signs above U+FFFF and a long text.
TEXTS = [None, "", " ", "a", "word", "two words", "a<P>b", "x<S", "P>y <M", "M><S<", "naïve café über", "\U0001F600é\U0001F600", "12 ab,c\n\td"]
TEXTS += [" ".join(random.Random(i).choices(["river", "señal", "42", "<", "P>", "—"], k=30 * i)) for i in range(40)] + ["long text " * 40_000]


def infill_plainly(doc_id: int, text: str) -> tuple:
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_infilling_equals_a_plain_version_and_restores(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    made = infilling.from_infilling(infilling.to_infilling(spark.createDataFrame(rows, "doc_id long, text string, output string")))
    found = {r.doc_id: r for r in made.collect()}
    assert len(found) == len(TEXTS) and {r.form for r in found.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(TEXTS):
        assert tuple(found[i])[1:6] == infill_plainly(i, text or "")
        assert found[i].restored == (text or "")


def test_exchange_of_blocks():
    data = bytearray(b"keep12345abc")
    infilling.exchange(data, 4, 9, 12)
    assert data == b"keepabc12345"


# -- filter audit -----------------------------------------------------------------


def audit_plainly(docs: list[tuple], labels: dict) -> dict:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in docs}
    fails = {}
    for i, text, _ in docs:
        t, w = text or "", words[i]
        fails[i] = {
            "A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)), "E": any((u or "") == t and j < i for j, u, _ in docs),
        }
    out = {}
    for part in {s or "" for *_, s in docs}:
        ids = [i for i, _, s in docs if (s or "") == part]
        totals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                totals[f] += len(gone)
                all_failing = [i for i in ids if fails[i][f]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(all_failing) - len(gone), sum(sum(fails[i].values()) == 1 for i in all_failing),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone), f,
                ]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = totals[row[-1]]
    return out


def test_audit_equals_running_every_order(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(90)] + ["BIG", "Word", "50%", "a|b", "é"]
    texts = [" ".join(rng.choices(vocabulary[: rng.choice([20, 60, 95])], k=rng.choice([3, 49, 50, 80]))) for _ in range(60)]
    texts += [None, "", "  \t", *rng.choices(texts, k=30), *[texts[0]] * 9]
    docs = [(i * 3, t, rng.choice(["web", "books", None])) for i, t in enumerate(texts)] + [(9999, "alone", "tiny")]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i, *_ in docs[::2]}
    found = filter_audit.audit_filters(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, part int"),
        spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"),
    ).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == audit_plainly(docs, labels)
    assert len(found) == 4 * 600


def test_shapley_values_of_known_games():
    alone = [10 * m.bit_count() for m in range(32)]
    assert filter_audit.shapley_values(alone) == [10] * 5
    shared = [0] + [12] * 31  # every filter removes the same documents
    assert [v * 5 for v in filter_audit.shapley_values(shared)] == [12] * 5


# -- pages ------------------------------------------------------------------------


def pages_of(spark, pages):
    rows = [(i, u, p, "clash") for i, (u, p) in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, site string")


def made_up_site(n: int) -> list[tuple[str, str, str]]:
    """Made-up pages of one site whose names give nothing away: a notice that all share, a lead that some have, comments."""
    rng, out = random.Random(n), []
    for i in range(n):
        words = [" ".join(rng.choices("river stone cloud amber &amp; quiet lantern".split(), k=rng.randint(15, 40))) for _ in range(4)]
        lead = f"<h2>{words[3]}</h2>" if i % 3 else ""
        body = "".join(f"<p>{w}<br>more <i>of</i> it" for w in words[:3])
        out.append((
            "https://news.example.com/" + str(i),
            f"<html><head><title>t</title></head><body><div class=x1><div>Join now</div><a href=/>Home</a></div><div class=x2><h1>Title {i}</h1>"
            f"{lead}{body}<div>Read our paper every day</div></div><div id='comments'><p>{words[0]}</div><script>if (a<b) '</p>'</script>"
            + ("</body></html>" if i % 2 else "<p class='cut"),
            "\n\n".join([f"Title {i}", *([html.unescape(words[3])] if i % 3 else []), *[html.unescape(w) + " more of it" for w in words[:3]]]),
        ))
    return out


def test_texts_that_a_site_repeats_are_left_out(spark):
    site = made_up_site(30)
    pages = [(u, p) for u, p, _ in site] + [(None, None), ("no url", ""), ("https://other.example.com/", "plain text"), site[0][:2]]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(pages_of(spark, pages)).collect()}
    assert [found[i] for i in range(30)] == [text for *_, text in site]
    assert [found[i] for i in range(30, 34)] == ["", "", "plain text", site[0][2]]


def test_copies_of_a_page_do_not_make_its_text_a_template(spark):
    pages = [("https://a.example.com/", "<article><h1>One</h1><p>The only text</p></article>")] * 9
    assert {r.text for r in wrappers.extract_main_text(pages_of(spark, pages)).collect()} == {"One\n\nThe only text"}


def test_wrappers_are_folded_into_optional_and_repeated_parts():
    def wrapper(page: str) -> wrappers.Part:
        return wrappers.page_wrapper(parse_page(page), len(page))

    merged = wrappers.merge(wrapper("<h1>a</h1><p>b<p>c"), wrapper("<h1>a</h1><ul><li>x</ul><p>d"))
    assert [(p.kind.strip(), p.optional, p.repeated) for p in merged.inner] == [("h1", False, False), ("ul", True, False), ("p", False, True)]
    groups = wrapper("<h2>a</h2><p>b</p><h2>c</h2><p>d</p><h2>e</h2><p>f</p>").inner
    assert [(p.kind, p.repeated, [q.kind.strip() for q in p.inner]) for p in groups] == [("()", True, ["h2", "p"])]
    many = wrapper("".join(f"<div class='{'x' * i}'>a</div><p>b</p>" for i in range(200)))
    assert len(wrappers.flat(many.inner)) == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_articles_of_the_page_table(spark, scale):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables_dir(scale)}/pages.parquet").collect()}
    found = {r.page_id: r for r in jobs.page_texts(spark, tables_dir(scale)).collect()}
    assert found.keys() == pages.keys()
    for i, page in pages.items():
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", page or "", re.DOTALL)
        parts = re.split(r"</?(?:h1|p)>", article[1] if article else "")
        texts = [" ".join(html.unescape(re.sub("<[^>]*>", "", p.replace("<br>", " "))).split()) for p in parts]
        assert found[i].text == "\n\n".join(t for t in texts if t)
        assert found[i].n_chars == len(found[i].text)


def test_empty_tables(spark):
    docs, pages = spark.createDataFrame([], "doc_id long, text string, source string"), pages_of(spark, [("u", "p")]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (infilling.to_infilling(docs), filter_audit.audit_filters(docs, labels), wrappers.extract_main_text(pages)):
        assert result.isEmpty()
