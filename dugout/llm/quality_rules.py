"""Quality rules from robust outlier detection: texts whose statistics are unlike those of their language and source.

Each text is described by a few transformed statistics. For every language and source, the mean and covariance of the most
concentrated part of the texts are estimated (the minimum covariance determinant), so that junk does not widen the notion of
normal. Texts far from that core, by Mahalanobis distance, are rejected. All steps are SQL expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.sources.sinks import cut_lineage

WORD = r"[^\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: The transformed statistics, each with the least standard deviation that counts as normal variation.
STATISTICS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.15,
    "ln(1 + 100 * n_symbols / word_chars)": 0.35,
    "ln(1 + 100 * n_dup_lines / n_words)": 0.5,
    "n_repeat_words / n_words": 0.1,
}
#: The share of texts in the core, and what its covariance is multiplied by to match that of a normal distribution (5 statistics).
#: Half is the least share that fixes a core, so junk cannot enter it before it makes up about half of a source.
CORE_SHARE, CORE_FACTOR = 0.5, 1.912
#: The squared distance that one text in 10,000 exceeds in a normal distribution of 5 statistics.
MAX_DISTANCE = 25.7
#: The estimates of a group move towards those of all texts as if it had so many texts like the rest.
SHARED_ROWS = 50


def bind(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: str) -> Column:
    """How many words lie in a window of eight words that occurs at least twice in the array, first occurrence included."""
    items = ", ".join(f"{words}[i + {k}]" for k in range(WINDOW))
    windows = F.expr(
        f"if(size({words}) < {WINDOW}, array(), transform(sequence(0, size({words}) - {WINDOW}), i -> xxhash64({items})))"
    )

    def covered(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = bind(order, lambda s: F.filter(s, lambda x, k: (
            ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
        )))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(
            F.array_sort(F.transform(twins, lambda x: x["i"])),
            start,
            lambda a, i: F.struct(i.alias("last"), (a["total"] + F.least(F.lit(WINDOW), i - a["last"])).alias("total")),
            lambda a: a["total"],
        )

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))).cast("long")


def with_text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; all 0 for a NULL text.

    Words are what lies between ASCII white space. Lines with a word that equal an earlier line count as repeated.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(WORD.replace("\\\\", "\\")))
    rows = documents.withColumn("_text", body).withColumn("_words", F.expr(f"regexp_extract_all(_text, '{WORD}', 0)"))
    return rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.aggregate("_words", F.lit(0).cast("long"), lambda total, word: total + F.length(word)),
        "n_symbols": (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words("_words"),
    }).drop("_text", "_words")


def _moments() -> list[Column]:
    """Means and covariances of the columns x0, x1, ..., with the least variation added."""
    found = []
    for i, least in enumerate(STATISTICS.values()):
        found.append(F.avg(f"x{i}").alias(f"m{i}"))
        found += [
            (F.covar_pop(f"x{i}", f"x{j}") * CORE_FACTOR + (least**2 if i == j else 0.0)).alias(f"c{i}{j}")
            for j in range(i + 1)
        ]
    return found


def _shrunk(moments: DataFrame) -> DataFrame:
    """Move each group's moments towards those of all texts, the row with an empty ``part``, the more so the fewer texts it has."""
    shared = moments.where("part = ''").first()
    names = [c for c in moments.columns if c not in ("part", "rows")]
    return moments.selectExpr("part", *(f"(rows * {c} + {SHARED_ROWS} * {shared[c]!r}D) / (rows + {SHARED_ROWS}) as {c}" for c in names)) if shared else moments


def _whitening(moments: DataFrame) -> DataFrame:
    """From covariances ``c``, the inverse ``w`` of their Cholesky factor, by the usual recurrences."""
    n, factor, inverse = len(STATISTICS), [], []
    for i in range(n):
        for j in range(i + 1):
            rest = " ".join(f"- l{i}{k} * l{j}{k}" for k in range(j))
            factor.append(f"sqrt(c{i}{i} {rest}) as l{i}{i}" if i == j else f"(c{i}{j} {rest}) / l{j}{j} as l{i}{j}")
    for i in range(n):
        inverse.append(f"1 / l{i}{i} as w{i}{i}")
        for j in reversed(range(i)):
            inverse.append(f"-({' + '.join(f'l{i}{k} * w{k}{j}' for k in range(j, i))}) / l{i}{i} as w{i}{j}")
    keep = ["part", *(f"m{i}" for i in range(n)), *(f"w{i}{j}" for i in range(n) for j in range(i + 1))]
    return moments.selectExpr("*", *factor).selectExpr("*", *inverse).select(*keep)


def _distance() -> Column:
    """The squared Mahalanobis distance of x from the mean m under the whitening w."""
    n = len(STATISTICS)
    sides = [" + ".join(f"w{i}{j} * (x{j} - m{j})" for j in range(i + 1)) for i in range(n)]
    return F.expr(" + ".join(f"pow({side}, 2)" for side in sides))


def core_estimates(points: DataFrame, steps: int = 4) -> DataFrame:
    """For each ``part``, the mean and whitening of its core, from rows with columns x0, x1, ... .

    Starts from the texts nearest to the medians and repeats the concentration step: estimate from the current core, then
    take the nearest half as the next core. Each step lowers the determinant of the covariance. All texts together are estimated
    as well, and small groups lean on that estimate.
    """
    points = points.unionByName(points.withColumn("part", F.lit("")))
    n = len(STATISTICS)
    columns = ["part", *(f"x{i}" for i in range(n))]
    middle = cut_lineage(
        points.groupBy("part").agg(*[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(n)]), "cores"
    )
    spread = [f"pow((x{i} - m{i}) / {least}, 2)" for i, least in enumerate(STATISTICS.values())]
    placed = points.select(*columns).join(middle, "part").withColumn("d", F.expr(" + ".join(spread)))
    for _ in range(steps):
        limits = cut_lineage(placed.groupBy("part").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("limit")), "cores")
        core = placed.join(limits, "part").where("d <= limit")
        moments = cut_lineage(core.groupBy("part").agg(F.count("*").alias("rows"), *_moments()), "cores")
        estimates = cut_lineage(_whitening(_shrunk(moments)), "cores")
        placed = points.select(*columns).join(estimates, "part").withColumn("d", _distance())
    return estimates


def judge(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Statistics and verdict for every document: its id, language and source with the columns below.

    Adds the five statistics, ``base_failed`` (fewer than 20 words, or more than 30 % of them in repeated windows),
    ``distance`` from the core of its language and source, and ``kept``. Texts that fail the base rules have no distance, take no
    part in the estimates and are not kept. NULL languages and sources form groups of their own. An empty table stays empty.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    texts = documents.select(doc_id, lang, source, F.col(text).alias("_body"))
    rows = with_text_statistics(texts, "_body").drop("_body").withColumn("base_failed", failed)
    group = F.to_json(F.struct(F.col(lang).alias("l"), F.col(source).alias("s")))
    rows = cut_lineage(rows.withColumn("part", group), "text-statistics")
    placed = rows.selectExpr("*", *(f"if(base_failed, null, {x}) as x{i}" for i, x in enumerate(STATISTICS)))
    estimates = core_estimates(placed.where("not base_failed"))
    found = placed.join(estimates, "part", "left").withColumn("distance", F.sqrt(_distance()))
    far = F.coalesce(F.col("distance") > MAX_DISTANCE**0.5, F.lit(False))
    names = [c for c in rows.columns if c != "part"]
    return found.withColumn("kept", ~F.col("base_failed") & ~far).select(*names, "distance", "kept")
