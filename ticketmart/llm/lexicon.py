"""Learn a lexicon of toxic terms, in any language, from documents labelled toxic or clean.

An entry is a lowercase word, or a stem such as ``idiot*`` that matches all longer words with that
prefix. Its value is the probability that a single occurrence, on its own, makes a document toxic.

Duplicates of a toxic document must not make all its words look toxic, so evidence is counted in
*contexts*: toxic documents that are the first to contain some bigram starting with the word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    left,
    lit,
    sqrt,
    tanh,
)

from ticketmart.llm.arrays import sorted_distinct, iter_text_chunks, to_utf8_bytes
from ticketmart.llm.grammar import SYMBOL_BY_WORD
from ticketmart.llm.words import Words, build_char_classes
from ticketmart.operators.ranking import top_k
from ticketmart.storage.scratch import temporary_table

TOKEN_ALPHABET = build_char_classes(rb"[a-z0-9'\x80-\xFF]", marks=b'.!?,;:"\n')

# Common English insults that seed the lexicon before training.
SEED_TOXIC_TERMS = (
    "asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum scumbag stupid worthless"
).split()
SEED_PROBABILITY = 0.35

# Priors: the number of insults in a vocabulary, and the toxic fraction of documents containing one.
EXPECTED_INSULTS, INSULT_TOXIC_SHARE = 100, 0.9
# An entry reaches probability 0.5 at this many contexts. Entries below MIN_PROBABILITY are dropped.
PRIOR_CONTEXT_COUNT = 8
MIN_PROBABILITY = 0.15
# Stems generalise to unseen words, so they are capped to stop a single match from flagging a document.
# High-probability words say nothing about unseen ones and are excluded from stem scoring.
MAX_STEM_CHANCE, WELL_KNOWN_CHANCE = 0.45, 0.75
STEM_LENGTHS, MIN_STEM_FORMS = range(3, 11), 3
# Minimum ratio of toxic to clean documents for an entry to be a candidate.
MIN_WORD_ODDS, MIN_STEM_ODDS = 4, 2
# Maximum number of frequent non-candidate words to filter out before the shuffle.
MAX_COMMON_WORDS = 10_000


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and normalised punctuation, appending a newline to each text."""
    normalized = pc.utf8_lower(texts)
    for pattern, replacement in (
        ("’", "'"),
        ("[“”„«»]", '"'),
        ("[–—…]", ","),
        ("[\xa0¡¿‘]", " "),
    ):
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    return Words.split(
        [text + b"\n" for text in to_utf8_bytes(normalized)], TOKEN_ALPHABET
    )


def seed_lexicon() -> dict[str, float]:
    """Return the initial lexicon, containing only the seed terms."""
    return dict.fromkeys(SEED_TOXIC_TERMS, SEED_PROBABILITY)


def learn_lexicon(examples: DataFrame, max_entries: int) -> dict[str, float]:
    """Extend the seed lexicon with the top ``max_entries`` words and stems from labelled texts.

    ``examples`` is a materialised sample with ``doc_id``, ``text`` and ``label`` columns. The seed
    lexicon is returned unchanged unless both classes are present.
    """
    counts = examples.mapInArrow(_count_words, "word string, toxic long, clean long")
    counts = (
        counts.filter(~col("word").isin(list(SYMBOL_BY_WORD)))
        .groupBy("word")
        .agg(*_document_count_aggs())
    )
    with temporary_table(counts) as vocabulary:
        vocab_size, toxic, clean = vocabulary.agg(
            F.count("*"), *_document_count_aggs()
        ).first()
        if not (toxic and clean):
            return seed_lexicon()
        null_model = _NullModel(vocab_size, toxic / (toxic + clean))
        with temporary_table(_get_word_contexts(examples, vocabulary)) as contexts:
            words = _score_candidate_words(
                vocabulary, contexts, null_model, max_entries
            )
            is_uncertain = ~col("word").isin(
                [word for word, prob in words.items() if prob >= WELL_KNOWN_CHANCE]
            )
            stems = _score_candidate_stems(
                vocabulary.filter(is_uncertain),
                contexts.filter(is_uncertain),
                null_model,
                max_entries,
            )
    return {
        entry: prob
        for entry, prob in (seed_lexicon() | words | stems).items()
        if prob >= MIN_PROBABILITY
    }


@dataclass(frozen=True)
class _NullModel:
    """Baseline statistics of a sample: vocabulary size (``words``) and toxic fraction of word occurrences."""

    words: int
    toxic_share: float

    def of_insult(self, toxic: Column, clean: Column) -> Column:
        """Return the posterior probability that an entry is an insult, given its toxic and clean counts."""
        log_odds = (
            math.log(EXPECTED_INSULTS / self.words)
            + toxic * math.log(INSULT_TOXIC_SHARE / self.toxic_share)
            + clean * math.log((1 - INSULT_TOXIC_SHARE) / (1 - self.toxic_share))
        )
        return 0.5 + 0.5 * tanh(0.5 * log_odds)


def _get_word_contexts(examples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the context document ids (``witness``) of each ``word`` found mostly in toxic documents.

    The most frequent non-candidate words would dominate the join, so they are dropped before the shuffle.
    """
    is_candidate = col("toxic") >= MIN_WORD_ODDS * col("clean")
    common_words = (
        top_k(vocabulary.filter(~is_candidate), "toxic", MAX_COMMON_WORDS, "word")
        .toArrow()["word"]
        .combine_chunks()
    )
    schema = "doc_id long, word string, next string"
    bigrams = examples.filter("label = 1").mapInArrow(
        partial(_extract_bigrams, common_words), schema
    )
    first_occurrences = bigrams.groupBy("word", "next").agg(
        F.min("doc_id").alias("witness")
    )
    return (
        first_occurrences.join(vocabulary.filter(is_candidate), "word", "left_semi")
        .drop("next")
        .distinct()
    )


def _score_candidate_words(
    vocabulary: DataFrame, contexts: DataFrame, null_model: _NullModel, limit: int
) -> dict[str, float]:
    """Return probabilities for the top candidate words and for every seed term in the sample."""
    count = col("count")
    toxic = col("toxic")
    clean = col("clean")
    word_prob = (
        null_model.of_insult(count, clean)
        * count
        / (count + clean + PRIOR_CONTEXT_COUNT)
    )
    candidates = (
        contexts.groupBy("word")
        .count()
        .join(vocabulary, "word")
        .select("word", word_prob.alias("chance"))
    )
    seed_prob = (toxic + PRIOR_CONTEXT_COUNT * SEED_PROBABILITY) / (
        toxic + clean + PRIOR_CONTEXT_COUNT
    )
    seeds = vocabulary.filter(col("word").isin(SEED_TOXIC_TERMS)).select(
        "word", seed_prob
    )
    top_words = top_k(
        candidates.filter(col("chance") >= MIN_PROBABILITY), "chance", limit, "word"
    )
    return dict(top_words.collect()) | dict(seeds.collect())


def _score_candidate_stems(
    vocabulary: DataFrame, contexts: DataFrame, null_model: _NullModel, limit: int
) -> dict[str, float]:
    """Score prefixes that are shared by many word forms in toxic documents and are rare in clean ones."""

    def explode_stems(words: DataFrame) -> DataFrame:
        exploded = words.withColumn("cut", explode(lit(list(STEM_LENGTHS)))).filter(
            "cut < length(word)"
        )
        return exploded.withColumn("stem", left("word", "cut"))

    forms, clean = col("forms"), col("clean")
    # Use the geometric mean: forms in one document are neither independent nor a single observation.
    evidence = sqrt(count_distinct("word") * count_distinct("witness")).alias(
        "evidence"
    )
    stem_stats = (
        explode_stems(contexts)
        .groupBy("stem")
        .agg(count_distinct("word").alias("forms"), evidence)
    )
    candidates = top_k(
        stem_stats.filter(forms >= MIN_STEM_FORMS), "evidence", limit, "stem"
    )
    by_stem = (
        explode_stems(vocabulary)
        .join(broadcast(candidates), "stem")
        .groupBy(candidates.columns)
    )
    prob = (
        null_model.of_insult(col("evidence"), clean)
        * forms
        / (forms + clean + PRIOR_CONTEXT_COUNT)
    )
    selected = by_stem.agg(*_document_count_aggs()).filter(
        (col("toxic") >= MIN_STEM_ODDS * clean) & (prob >= MIN_PROBABILITY)
    )
    return _prune_overlapping_stems(dict(selected.select("stem", prob).collect()))


def _prune_overlapping_stems(stem_probs: dict[str, float]) -> dict[str, float]:
    """Where one stem is a prefix of another, keep the more probable one, or the longer one on a tie."""
    overlaps = [
        (stem[:length], stem)
        for stem in stem_probs
        for length in range(len(stem))
        if stem[:length] in stem_probs
    ]
    pruned = {min(pair, key=stem_probs.get) for pair in overlaps}
    return {
        f"{stem}*": min(prob, MAX_STEM_CHANCE)
        for stem, prob in stem_probs.items()
        if stem not in pruned
    }


def _document_count_aggs() -> list[Column]:
    return [F.sum(label).alias(label) for label in ("toxic", "clean")]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies per chunk."""
    for chunk in iter_text_chunks(batches):
        tokens = tokenize(chunk["text"])
        word_ids, words = tokens.numbered()
        rows, word_ids = np.divmod(
            sorted_distinct(tokens.texts * len(words) + word_ids), len(words)
        )
        is_toxic = chunk["label"].to_numpy()[rows] == 1
        toxic, clean = (
            np.bincount(word_ids[mask], minlength=len(words))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"word": words, "toxic": toxic, "clean": clean})


def _extract_bigrams(
    common_words: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield bigrams, skipping those that start with a common word or a grammar word."""
    stop_words = pa.concat_arrays([common_words, pa.array(list(SYMBOL_BY_WORD))])
    for chunk in iter_text_chunks(batches):
        tokens = tokenize(chunk["text"])
        words = tokens.to_arrow().cast(pa.string())
        doc_ids = chunk["doc_id"].take(tokens.texts)
        bigrams = pa.record_batch(
            {"doc_id": doc_ids[:-1], "word": words[:-1], "next": words[1:]}
        )
        yield bigrams.filter(pc.invert(pc.is_in(bigrams["word"], stop_words)))
