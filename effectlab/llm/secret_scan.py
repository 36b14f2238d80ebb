"""Find secrets in texts: by known forms, and by how evenly the characters of long strings are spread.

Known forms are assignments to names like ``password``, access keys and long hexadecimal numbers. Other strings of 20 and more
characters are candidates if they mix letters and digits. A window moves along each, and the entropy of its characters follows
from their counts, of which a step changes two. A candidate whose most even window is above the limit of its
character class is a secret, unless the allow-list names it.

All steps are built-in expressions. Positions follow from the lengths of matches and of the text between them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Form(NamedTuple):
    kind: str
    pattern: str
    group: int  # whose length counts
    least: int  # a match is dropped if that is shorter


FORMS = (
    Form("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Form("access", r"AKIA[A-Z0-9]+", 0, 20),
    # written with its least length: a shorter run can't hide a longer one here
    Form("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATES = Form("entropy", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 0, 20)
#: Class, what its strings look like, and the least entropy of a secret's window in bits. 20 random hexadecimal digits
#: have about 3.4 bits, as many random letters and digits about 4.0.
CLASSES = (("hex", r"^[0-9a-fA-F-]+$", 3.0), ("base62", r"^[A-Za-z0-9]+$", 3.6), ("base64", r"^[A-Za-z0-9+/_=-]+$", 3.7))
#: Harmless strings with letters and digits: numbered words and paths, UUIDs, dates with text.
ALLOWED = (
    r"^[A-Za-z]+[-_/=]?[0-9]{1,8}$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^([A-Za-z]+|[0-9]+)([-_/=+]+([A-Za-z]+|[0-9]+))*[-_/=+]*$",
    r"(?i)example|placeholder|changeme|x{6}|lorem|123456789",
)
WINDOW = 20


def window_entropy(text: str, window: int = WINDOW) -> F.Column:
    """The largest entropy, in bits a character, of any ``window`` neighbouring characters of a column.

    With counts c it is log2(window) - sum(c log2 c) / window. A step adds a character and drops one, so it changes
    two terms of the sum.
    """
    count = lambda held, c: F.length(held) - F.length(F.replace(held, c))
    term = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(state, c):
        full = F.length(state["held"]) == window
        old = F.substring(state["held"], 1, 1)
        had = count(state["held"], old)
        held = F.when(full, F.substring(state["held"], 2, window)).otherwise(state["held"])
        total = state["sum"] + F.when(full, term(had - 1) - term(had)).otherwise(0.0)
        n = count(held, c)
        total = total + term(n + 1) - term(n)
        held = F.concat(held, c)
        least = F.when(F.length(held) == window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(held.alias("held"), total.alias("sum"), least.alias("least"))

    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))
    entropy = F.aggregate(F.split(text, ""), start, step, lambda s: F.log2(F.lit(float(window))) - s["least"] / window)
    return F.greatest(entropy, F.lit(0.0))


def _matches(form: Form, number: int) -> F.Column:
    """Matches in a text with the lengths of what lies before each."""
    pattern = F.lit(form.pattern)
    found = F.arrays_zip(F.split("text", form.pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, 0).alias("match"),
                         F.regexp_extract_all("text", pattern, form.group).alias("value"))
    found = F.filter(found, lambda m: m["match"].isNotNull())
    rows = F.transform(found, lambda m, i: F.struct(
        F.lit(number).alias("form"), i.alias("nth"), F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("size"),
        F.length(m["value"]).alias("counts"), F.when(F.lit(form is CANDIDATES), m["match"]).alias("candidate")))
    return F.when(F.rlike("text", pattern), rows).otherwise(F.array().cast(_MATCH))


_MATCH = "array<struct<form:int,nth:int,gap:int,size:int,counts:int,candidate:string>>"


def secret_spans(documents: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The secrets in each row of ``documents (doc_id, text)``, of which all columns are kept but the text.

    Adds ``secrets``, an array of ``start, form, end, kind`` in this order: code points from 0, the end exclusive. Known forms are
    found leftmost first and without overlap within a kind; strings found by entropy don't overlap those.
    Null and empty texts have none. Repeated rows and null ids are kept.
    """
    forms = [*FORMS, CANDIDATES]
    kept = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*kept).alias("_kept"), F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("_row"))
    rows = rows.select("_row", "_kept", F.concat(*(_matches(f, i).cast(_MATCH) for i, f in enumerate(forms))).alias("m"))
    rows = rows.select("_row", "_kept", F.explode_outer("m").alias("m")).select("_row", "_kept", "m.*").repartition("_row")
    before = Window.partitionBy("_row", "form").orderBy("nth")
    rows = rows.withColumn("end", (F.sum("gap").over(before) + F.sum("size").over(before)).cast("long"))
    rows = rows.withColumn("start", F.col("end") - F.col("size"))

    least = F.element_at(F.array(*(F.lit(f.least) for f in forms)), F.col("form") + 1)
    limit = F.coalesce(*(F.when(F.rlike("candidate", F.lit(p)), F.lit(bits)) for _, p, bits in CLASSES))
    secret = F.rlike("candidate", F.lit("[0-9]")) & F.rlike("candidate", F.lit("[A-Za-z]"))
    for pattern in allowed:
        secret = secret & ~F.rlike("candidate", F.lit(pattern))
    secret = F.when(secret, window_entropy("candidate") >= limit).otherwise(False)
    known = F.col("form") < len(FORMS)
    rows = rows.withColumn("good", F.coalesce((F.col("counts") >= least) & F.when(known, True).otherwise(secret), F.lit(False)))
    by_place = Window.partitionBy("_row").orderBy("start", "form")
    sure = known & F.col("good")
    rows = rows.withColumns({
        "passed": F.max(F.when(sure, F.col("end"))).over(by_place.rowsBetween(Window.unboundedPreceding, 0)),
        "next": F.min(F.when(sure, F.col("start"))).over(by_place.rowsBetween(0, Window.unboundedFollowing))})
    free = (F.coalesce("passed", F.lit(0)) <= F.col("start")) & (F.coalesce("next", F.col("end")) >= F.col("end"))
    kind = F.element_at(F.array(*(F.lit(f.kind) for f in forms)), F.col("form") + 1)
    found = F.when(F.col("good") & (known | free), F.struct("start", "form", "end", kind.alias("kind")))
    return rows.groupBy("_row").agg(F.first("_kept").alias("_kept"), F.array_sort(F.collect_list(found)).alias("secrets")).select("_kept.*", "secrets")


def redact(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of every secret in ``documents (doc_id, text)``; all rows and columns are kept."""
    found = secret_spans(documents.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text"))
    found = found.filter(F.size("secrets") > 0).distinct().withColumnRenamed("secrets", "_secrets")
    marked = documents.join(found, F.expr("doc_id <=> _id and xxhash64(text) = _hash"), "left")
    end = lambda spans: F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0)).cast("int")

    def before(secret, i):  # secrets may overlap: what follows the furthest end so far
        done = end(F.slice("_secrets", 1, i))
        start = secret["start"].cast("int")
        return F.when(start >= done, F.concat(F.substring("text", done + 1, start - done), F.lit(mask))).otherwise("")

    clean = F.concat(F.array_join(F.transform("_secrets", before), ""), F.substring("text", end(F.col("_secrets")) + 1, F.length("text")))
    return marked.withColumn("text", F.when(F.col("_secrets").isNotNull(), clean).otherwise(F.col("text"))).select(*documents.columns)


def scan_report(documents: DataFrame) -> DataFrame:
    """Counts of the known forms for each row of ``documents (doc_id, text)``, with all places.

    ``n_assign, n_access, n_hex``; ``base_sha256``, a digest of the places of these; ``spans``, the places of all secrets, as
    ``kind:start:end`` joined by commas.
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["form"] < len(FORMS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(f.kind).alias(f"n_{f.kind}") for f in FORMS]
    return secret_spans(documents.select("doc_id", "text")).select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed("secrets").alias("spans"))
