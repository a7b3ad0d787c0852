"""URL filtering with explicit rules and a naive Bayes fallback over URL tokens.

Host names concatenate words, so each run of letters is first segmented into its most likely words
under a unigram model. Word counts are looked up with joins, so the vocabulary is never truncated.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    unhex,
    when,
)

from tripscope.llm.frames import pack_columns, unpack_columns, sanitize_text
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.lineage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

# Words that indicate gambling, adult, pharmacy, piracy and spam sites.
BLOCKLIST_WORDS = """
    adult bets betting casino cialis escort gambling jackpot lottery malware payday phishing pills
    poker porn roulette slots spam torrent viagra warez xxx
""".split()

# Words that are common in host names but may be missing from the corpus.
HOST_WORDS = """
    ads app best blog book buy cheap city club com daily deal edu example free game gov home hotel
    info live mail market media net news online org play shop site sport store tech the top travel
    web wiki win world www
""".split()

_LISTED_WORD_SHARE = 1e-3
_BLOCKLIST_PRIOR = 100_000
_MAX_WORD_LENGTH = 24
_LETTERS = r"\p{L}+"
# Match words delimited by whitespace or punctuation, excluding parts of URLs and email addresses.
_PROSE_WORD = r"""(?<![^\s("'])\p{L}++(?=[.,;:!?)"']*+(?:\s|$))"""
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>"


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TokenModel:
    """Multinomial naive Bayes model: the prior log-odds of blocking and a ``weight`` per token."""

    prior: float
    weights: DataFrame
    n_bytes: int


def count_page_words(pages: DataFrame) -> DataFrame:
    """Count the words in the visible text of ``html``, returning ``word`` and ``count``."""
    visible_text = lower(regexp_replace(sanitize_text("html"), _MARKUP, " "))
    words = explode(regexp_extract_all(visible_text, lit(_PROSE_WORD), 0))
    return pages.select(words.alias("word")).groupBy("word").count()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    word_counts: DataFrame,
    blocklist: Sequence[str] = BLOCKLIST_WORDS,
    threshold: float = 0.9,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and ``block_probability``.

    The host is the part of ``url`` from the first ``://`` to the next ``/``, ``?`` or ``#``, with
    A-Z lowercased. The path follows it, up to a ``?`` or ``#``. Both are empty if the URL is null
    or lacks ``://``; such a URL has no tokens and gets the prior probability. The longest matching
    rule sets the verdict, with ties broken by rule order. If no rule matches, the verdict is
    ``block`` when the probability is at least ``threshold``.

    The classifier is trained on the distinct input URLs. Those blocked by a rule or containing a
    ``blocklist`` word are positive examples, and the rest are negative. Each input row produces
    one output row, and result columns overwrite existing columns of the same name.
    """
    parsed = pack_columns(pages, address=_parse_url(sanitize_text("url"))).select(
        "row", "address.*"
    )
    distinct_urls = checkpoint(parsed.select("host", "path").distinct())
    hosts, host_bytes = checkpoint_with_count(
        segment_hosts(distinct_urls, word_counts, [*HOST_WORDS, *blocklist]),
        "64 + 2 * octet_length(host) + 16 * size(host_words)",
    )
    tokens = concat("host_words", regexp_extract_all(lower("path"), lit(_LETTERS), 0))
    examples = size_aware_join(distinct_urls, hosts, ["host"], host_bytes).withColumn(
        "tokens", tokens
    )
    rule = _match_longest_rule(rules)
    is_blocked = rule["verdict"].eqNullSafe("block") | arrays_overlap(
        "tokens", _string_array_literal(blocklist)
    )
    model = fit_token_model(examples.withColumn("blocked", is_blocked), blocklist)

    scored, scored_bytes = checkpoint_with_count(
        score_tokens(examples, model),
        "96 + 2 * octet_length(host) + octet_length(path) + 16 * size(host_words)",
    )
    model_verdict = when(col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    return unpack_columns(
        size_aware_join(parsed, scored, ["host", "path"], scored_bytes),
        host=col("host"),
        path=col("path"),
        rule=rule["name"],
        verdict=coalesce(rule["verdict"], model_verdict),
        host_words=col("host_words"),
        block_probability=col("block_probability"),
    )


def segment_hosts(
    hosts: DataFrame, word_counts: DataFrame, extra_words: Sequence[str] = HOST_WORDS
) -> DataFrame:
    """Return each distinct ``host`` with ``host_words``, its most likely word segmentation.

    A word's probability is its relative frequency in ``word_counts``, plus a small boost if it is
    in ``extra_words``. Out-of-vocabulary letter sequences are left unsplit.
    """
    counts, total_count = checkpoint_with_count(word_counts, "count")
    extra_probs = hosts.sparkSession.range(1).select(
        explode(_string_array_literal(extra_words)), lit(_LISTED_WORD_SHARE)
    )
    word_probs = counts.select(
        "word", (col("count") / (total_count + 1)).alias("share")
    ).union(extra_probs)
    host_runs = (
        hosts.select("host")
        .distinct()
        .select("host", regexp_extract_all("host", lit(_LETTERS), 0).alias("runs"))
    )
    # Use a digest as the join key to avoid copying a long host name to each of its substrings.
    substrings = (
        host_runs.selectExpr("unhex(md5(host)) AS digest", "explode(runs) AS run")
        .select("digest", explode(_truncated_suffixes("run")).alias("tail"))
        .selectExpr("*", "explode(sequence(1, length(tail))) AS size")
        .selectExpr("digest", "left(tail, size) AS word")
    )
    candidate_words, n_bytes = checkpoint_with_count(
        substrings.select("word").distinct(), "96 + octet_length(word)"
    )
    known_words = (
        size_aware_join(word_probs, candidate_words, ["word"], n_bytes, "semi")
        .groupBy("word")
        .agg(log(F.sum("share")).alias("log_share"))
    )
    words_by_host = (
        size_aware_join(substrings, known_words, ["word"], n_bytes)
        .groupBy("digest")
        .agg(collect_set(struct("word", "log_share")).alias("known"))
    )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                _segment_runs(row["runs"], row["known"] or [], total_count)
                for row in batch.to_pylist()
            ]
            words = pa.array(words, pa.list_(pa.string()))
            yield pa.record_batch({"host": batch["host"], "host_words": words})

    return (
        host_runs.withColumn("digest", unhex(md5("host")))
        .join(words_by_host, "digest", "left")
        .mapInArrow(segment_batches, "host string, host_words array<string>")
    )


def viterbi(
    text: str, log_probs: dict[str, float], unknown_log_prob: float
) -> list[str]:
    """Return the most likely word segmentation, penalising unknown words tenfold per letter."""
    letter_penalty = -math.log(10)
    best_scores, backpointers = [0.0], [0]
    best_unknown = (-math.inf, 0)
    for stop in range(1, len(text) + 1):
        best_unknown = max(best_unknown, (best_scores[-1] + unknown_log_prob, stop - 1))
        best_unknown = (best_unknown[0] + letter_penalty, best_unknown[1])
        known_candidates = (
            (best_scores[start] + log_probs[text[start:stop]], start)
            for start in range(max(stop - _MAX_WORD_LENGTH, 0), stop)
            if text[start:stop] in log_probs
        )
        score, start = max([best_unknown, *known_candidates])
        best_scores.append(score)
        backpointers.append(start)

    words, stop = [], len(text)
    while stop:
        words.append(text[backpointers[stop] : stop])
        stop = backpointers[stop]
    return words[::-1]


def fit_token_model(examples: DataFrame, blocklist: Sequence[str] = ()) -> TokenModel:
    """Fit naive Bayes with add-one smoothing to predict ``blocked`` from ``tokens``.

    Words in ``blocklist`` get a strong prior, so a single one is enough to block a URL even if it
    appears in very few examples.
    """
    n_blocked, n_examples = examples.agg(count_if("blocked"), count("*")).first()
    counts, totals = checkpoint_with_metrics(
        examples.selectExpr("explode(tokens) AS token", "blocked")
        .groupBy("token")
        .agg(count_if("blocked").alias("bad"), count_if(~col("blocked")).alias("good")),
        bad="sum(bad + 1)",
        good="sum(good + 1)",
        n_bytes="sum(48 + octet_length(token))",
    )
    pseudocount = when(
        array_contains(_string_array_literal(blocklist), col("token")), _BLOCKLIST_PRIOR
    ).otherwise(1)
    class_size_ratio = (totals["good"] or 1) / (totals["bad"] or 1)
    likelihood_ratio = (col("bad") + pseudocount) / (col("good") + 1) * class_size_ratio
    return TokenModel(
        math.log((n_blocked + 1) / (n_examples - n_blocked + 1)),
        counts.select("token", log(likelihood_ratio).alias("weight")),
        totals["n_bytes"] or 0,
    )


def score_tokens(examples: DataFrame, model: TokenModel) -> DataFrame:
    """Replace ``tokens`` with ``block_probability``. The other columns must form a unique key."""
    key_columns = [name for name in examples.columns if name != "tokens"]
    tokens = examples.select(*key_columns, explode_outer("tokens").alias("token"))
    log_odds = model.prior + coalesce(F.sum("weight"), lit(0))
    return (
        size_aware_join(tokens, model.weights, ["token"], model.n_bytes, "left")
        .groupBy(*key_columns)
        .agg((1 / (1 + exp(-log_odds))).alias("block_probability"))
    )


def _parse_url(url: Column) -> Column:
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return struct(host.alias("host"), path.alias("path"))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``."""
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name string, verdict string>"))


def _truncated_suffixes(column: str) -> Column:
    """Return all suffixes of a string column, each truncated to the maximum word length."""
    return regexp_extract_all(column, lit(f"(?=(.{{1,{_MAX_WORD_LENGTH}}}))."), 1)


def _segment_runs(
    runs: list[str], known_words: list[dict], total_count: int
) -> list[str]:
    log_probs = {entry["word"]: entry["log_share"] for entry in known_words}
    unknown_log_prob = math.log(min(1 / (total_count + 1), _LISTED_WORD_SHARE))
    return [word for run in runs for word in viterbi(run, log_probs, unknown_log_prob)]


def _string_array_literal(words: Sequence[str]) -> Column:
    return lit(list(words)).cast("array<string>")
