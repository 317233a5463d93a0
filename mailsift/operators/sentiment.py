"""Lexicon sentiment of email bodies.

Scoring rules:
  * tokens are the maximal runs of letters of the body, lower-cased;
  * a token equal to a non-modifier lexicon word (matched exactly as stored) is
    an assessment carrying that word's polarity and subjectivity;
  * a modifier token right before it multiplies both scores by the modifier's
    intensity;
  * ``no``, ``not`` or ``never`` right before the word, or right before its
    modifier, multiplies polarity by -0.5;
  * scores are clamped to [-1, 1] and [0, 1]; an email's scores are the means
    of its assessments, or 0.0 and 0.0 without any.

A small lexicon is written into the plan as a map, so scoring is a per-row projection
with no shuffle; a large one is joined to the distinct words of each email. The mean is
accumulated in token order, so the scores are bit-for-bit the same whatever the
partitioning (DBSCAN relies on coincident points being exactly equal).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that negate the assessment that follows them.
NEGATIONS = ["no", "not", "never"]

_ENTRIES = "map<string, struct<p:double,s:double,i:double,m:boolean>>"
#: Lexicons of up to this many words are written into the plan; larger ones are joined.
INLINE_WORDS = 5_000


def _entry() -> Column:
    """What the lexicon says about a word."""
    return F.struct(F.col("polarity").cast("double").alias("p"), F.col("subjectivity").cast("double").alias("s"),
                    F.col("intensity").cast("double").alias("i"), F.col("is_modifier").cast("boolean").alias("m"))


def _with_entries(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``_lex``: the lexicon entry of each token in ``_tok``, NULL for other words.

    Either way the entries stand in the order of the tokens, so scores don't depend on
    the size of the lexicon.
    """
    if lexicon.limit(INLINE_WORDS + 1).count() <= INLINE_WORDS:
        entries = [x for r in lexicon.select("word", _entry().alias("e")).collect()
                   for x in (F.lit(r["word"]), F.struct(*[F.lit(v).alias(k) for k, v in r["e"].asDict().items()]))]
        known = F.create_map(*entries) if entries else F.lit(None).cast(_ENTRIES)
        return tokens.withColumn("_lex", F.transform("_tok", lambda t: F.try_element_at(known, t)))
    # Rows are numbered once and written, as they could get other numbers when computed again.
    rows = tokens.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    known = (rows.select("_row", F.explode(F.array_distinct("_tok")).alias("word"))
             .join(lexicon.select("word", _entry().alias("e")), "word")
             .groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("word", "e"))).alias("_known")))
    return (rows.join(known, "_row", "left")
            .withColumn("_lex", F.transform("_tok", lambda t: F.try_element_at("_known", t))).drop("_row", "_known"))


def score_tokens(df: DataFrame, lexicon: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_s`` = struct(polarity, subjectivity, n_assessments) scoring ``body``.

    Built in three projections (tokens, lexicon entries per token, per-token
    scores) so that each array is computed once per row and the per-token work
    is constant-time array access.
    """
    negations = F.array(*[F.lit(w) for w in NEGATIONS])
    toks = df.withColumn("_tok", F.transform(
        F.regexp_extract_all(F.coalesce(F.col(body), F.lit("")), F.lit(r"(\p{L}+)"), 1), lambda t: F.lower(t)))
    info = _with_entries(toks, lexicon)
    tok, ent = F.col("_tok"), F.col("_lex")

    def score(i):
        entry = F.get(ent, i)
        prev_entry = F.get(ent, i - 1)
        prev_is_mod = F.coalesce(prev_entry["m"], F.lit(False))
        factor = F.when(prev_is_mod, prev_entry["i"]).otherwise(F.lit(1.0))
        negated = (F.coalesce(F.array_contains(negations, F.get(tok, i - 1)), F.lit(False))
                   | (prev_is_mod & F.coalesce(F.array_contains(negations, F.get(tok, i - 2)), F.lit(False))))
        pol = entry["p"] * factor * F.when(negated, F.lit(-0.5)).otherwise(F.lit(1.0))
        subj = entry["s"] * factor
        return F.when(entry.isNotNull() & ~entry["m"],
                      F.struct(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), pol)).alias("p"),
                               F.least(F.lit(1.0), F.greatest(F.lit(0.0), subj)).alias("s")))

    idx = F.sequence(F.lit(0), F.size(tok) - 1)
    scored = info.withColumn("_a", F.filter(
        F.transform(F.when(F.size(tok) > 0, idx).otherwise(F.array().cast("array<int>")), score),
        lambda x: x.isNotNull()))
    zero = F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("s"))
    sums = F.aggregate(F.col("_a"), zero,
                       lambda acc, x: F.struct((acc["p"] + x["p"]).alias("p"), (acc["s"] + x["s"]).alias("s")))
    n = F.size(F.col("_a"))
    return scored.withColumn("_s", F.struct(
        F.when(n > 0, sums["p"] / n).otherwise(F.lit(0.0)).alias("polarity"),
        F.when(n > 0, sums["s"] / n).otherwise(F.lit(0.0)).alias("subjectivity"),
        n.cast("int").alias("n_assessments"))).drop("_tok", "_lex", "_a")


def email_sentiment(emails: DataFrame, lexicon: DataFrame, keep=()) -> DataFrame:
    """(email_id, polarity, subjectivity, n_assessments[, keep...]) for every email."""
    return score_tokens(emails.select("email_id", *keep, "body"), lexicon).select(
        "email_id", *keep, "_s.polarity", "_s.subjectivity", "_s.n_assessments")


def sender_sentiment(emails: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean sentiment per raw sender; emails without assessments count 0.0."""
    scored = email_sentiment(emails, lexicon, keep=("from",))
    return scored.groupBy("from").agg(
        F.count(F.lit(1)).alias("emails"),
        F.count_if(F.col("n_assessments") > 0).alias("scored_emails"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"))


def minmax_scale(scores: DataFrame, cols=("polarity", "subjectivity")) -> DataFrame:
    """Add ``<col>_scaled`` = (x - min) / (max - min), 0 when the range is empty.

    The bounds are one aggregated row, broadcast to every task.
    """
    bounds = scores.agg(*[F.min(c).alias(f"_{c}_lo") for c in cols],
                        *[F.max(c).alias(f"_{c}_hi") for c in cols])
    out = scores.crossJoin(F.broadcast(bounds))
    for c in cols:
        lo, hi = F.col(f"_{c}_lo"), F.col(f"_{c}_hi")
        out = out.withColumn(f"{c}_scaled",
                             F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)))
    return out.drop(*[f"_{c}_lo" for c in cols], *[f"_{c}_hi" for c in cols])


def sentiment_grid(scaled: DataFrame, bins: int = 10) -> DataFrame:
    """Count of emails per occupied (x_bin, y_bin) cell of the scaled scores."""
    def b(c):
        return F.least(F.lit(bins - 1), F.floor(F.col(c) * bins)).cast("int")
    return (scaled.select(b("polarity_scaled").alias("x_bin"), b("subjectivity_scaled").alias("y_bin"))
            .groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("count")))
