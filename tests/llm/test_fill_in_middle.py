"""The fill-in-the-middle transformation against a plain version and an exact round trip."""

import hashlib
import re

from pyspark.sql import functions as F

from spamdex.llm.fill_in_middle import fill_in_middle, restored_text


def plain_version(doc_id, text):
    """Units, form and output, made unit by unit."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_a_plain_version_and_restore_the_text(spark):
    # Texts made up for the test; some hold marks or parts of marks.
    texts = [None, "", "a", "\n", "one two\nthree", "é😀ab1 漢字", "a <P> b", "<M>", "<", "P>", "a<<S b S>", "x" * 50_000, "ab 12 " * 9000]
    texts += [f"def f{i}(x):\r\n    return <x> + {i}  # ünit\n" for i in range(300)]
    rows = [(i, t, "own", 7) for i, t in enumerate(texts)] + [(None, "no id here", "own", 7), (5, texts[5], "own", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    made = fill_in_middle(docs).select("*", restored_text("output", "form").alias("restored")).collect()
    found = sorted([tuple(r) for r in made], key=repr)
    assert found == sorted([(i, *plain_version(i, t), t or "") for i, t, *_ in rows], key=repr)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).isEmpty()


def test_shares_are_parameters(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("some words here").alias("text"))
    assert {r.form for r in fill_in_middle(docs, plain_percent=0, spm_percent=100).collect()} == {"spm"}
    assert {r.form for r in fill_in_middle(docs, plain_percent=100).collect()} == {"plain"}
