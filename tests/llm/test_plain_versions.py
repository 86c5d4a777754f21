"""Tests each operator against a pure Python reference that processes one word or bit at a time. Texts are synthetic."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SCHEMAS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    create_df,
    generate_prose,
    splitmix64,
    spark_xxhash64,
    word_hash,
    extract_words,
    write_tables,
)
from tests.support import collect_sorted_rows
from tillflow.llm.arrays import GOLDEN_GAMMA
from tillflow.llm.context_mixing import MixerConfig, context_mixing_scores
from tillflow.llm.decontamination import decontaminate
from tillflow.llm.importance import N_BUCKETS, resample
from tillflow.llm.language_id import N_FEATURES, fit_tagger, tag_languages
from tillflow.llm.licenses import LICENSE_PHRASES, LICENSE_TEMPLATES
from tillflow.llm.line_rules import BOILERPLATE_PHRASES, clean_lines
from tillflow.llm.mixing import mix_sources, assign_round_robin_weights
from tillflow.llm.queries import license_labels
from tillflow.llm.words import ALPHANUMERIC_WORD_PATTERN
from tillflow.session import settings

GAMMA = int(GOLDEN_GAMMA)
SEED = (0).to_bytes(4)


def test_decontamination(spark):
    rng = random.Random(0)
    texts, items = (
        [" ".join(rng.choices("abCé-", k=rng.randrange(n))) for _ in range(n)]
        for n in (150, 25)
    )
    texts += EDGE_CASE_TEXTS
    results = collect_by_doc_id(
        decontaminate(
            documents(spark, texts),
            create_df(spark, [*enumerate(items)], SCHEMAS["benchmark"]),
            5,
        )
    )
    for doc_id, text in enumerate(texts):
        words, hit_positions, item_ids = (
            extract_words(text, ALPHANUMERIC_WORD_PATTERN),
            set(),
            set(),
        )
        for item_id, item in enumerate(
            extract_words(item, ALPHANUMERIC_WORD_PATTERN) for item in items
        ):
            for ngram in (
                item[start : start + 5]
                for start in range(max(len(item) - 4, bool(item)))
            ):
                for start in (
                    i for i in range(len(words)) if words[i : i + len(ngram)] == ngram
                ):
                    hit_positions.update(range(start, start + len(ngram)))
                    item_ids.add(str(item_id))
        row = results[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )


class ReferenceMixer:
    """Reference model for one context mixer shard. `counts` holds the initial shared tables, keyed by order, slot and bit."""

    SLOTS = (2**13, 2**18, 2**20, 2**12, 2**12, 2**12)

    def __init__(self, counts: Counter):
        self.counts = Counter(counts)
        self.squares = Counter()
        self.learned = Counter()

    @classmethod
    def bits(cls, gram: bytes):
        for bit_index in range(8):
            partial_byte = (gram[-1] | 256) >> 8 - bit_index
            contexts = (
                int.from_bytes(gram[5 - order : 5]) << 8 | partial_byte
                for order in range(6)
            )
            slots = [
                (order, splitmix64(context) % cls.SLOTS[order])
                for order, context in enumerate(contexts)
            ]
            yield gram[-1] >> 7 - bit_index & 1, partial_byte, slots

    def predict(
        self, gram: bytes, partial_byte: int, slots: list
    ) -> list[tuple[float, dict]]:
        """Return the mixer logit and the refined logit, each paired with its inputs keyed by parameter."""
        bit_counts = [(self.counts[slot, 0], self.counts[slot, 1]) for slot in slots]
        confidence = (
            sum(sum(counts) >= threshold for threshold in (1, 2, 4, 16, 128))
            for counts in bit_counts[-2:]
        )
        gate = len(gram[:5].rpartition(b" ")[2]), *confidence
        inputs = {
            (gate, order): math.log((ones + 0.2) / (zeros + 0.2))
            for order, (zeros, ones) in enumerate(bit_counts)
        }
        logit = max(
            -12,
            min(
                12,
                sum(
                    (1 / 6 + self.learned[param]) * value
                    for param, value in inputs.items()
                ),
            ),
        )
        lower_knot = min(int(logit + 12), 23)
        knots = {
            (partial_byte, lower_knot): lower_knot + 1 - (logit + 12),
            (partial_byte, lower_knot + 1): logit + 12 - lower_knot,
        }
        return [
            (logit, inputs),
            (
                logit
                + sum(self.learned[param] * value for param, value in knots.items()),
                knots,
            ),
        ]

    def learn(self, batch: list[tuple[bytes, int]]) -> None:
        gradients, batch_counts = Counter(), Counter()
        for gram, count in batch:
            for bit, partial_byte, slots in self.bits(gram):
                weight = min(count, self.counts[slots[-1], bit] + 1)
                for learning_rate, (logit, inputs) in zip(
                    (0.04, 0.02), self.predict(gram, partial_byte, slots)
                ):
                    error = (bit - 1 / (1 + math.exp(-logit))) * weight
                    gradients.update(
                        {
                            (param, learning_rate): error * value
                            for param, value in inputs.items()
                        }
                    )
                batch_counts.update({(slot, bit): count for slot in slots[3:]})
        for (param, learning_rate), gradient in gradients.items():
            self.squares[param] += gradient**2
            self.learned[param] += (
                learning_rate * gradient / math.sqrt(1 + self.squares[param])
            )
        self.counts.update(batch_counts)

    def cost(self, gram: bytes) -> float:
        logits = (
            (1 - 2 * bit) * self.predict(gram, partial_byte, slots)[1][0]
            for bit, partial_byte, slots in self.bits(gram)
        )
        return sum(math.log2(1 + math.exp(logit)) for logit in logits)


def test_context_mixing(spark):
    def extract_grams(text: str | None) -> list[bytes]:
        encoded = (
            " " * 5 + "".join(f"{word} " for word in extract_words(text)) + "\n"
        ).encode()
        return [encoded[start : start + 6] for start in range(len(encoded) - 5)]

    texts = [
        *(generate_prose(seed, 150) for seed in range(8)),
        *EDGE_CASE_TEXTS,
        generate_prose(1, 150, "de") * 3000,
    ]
    train_counts = Counter(gram for text in texts[:6] for gram in extract_grams(text))
    shared_counts = Counter()
    for gram, count in train_counts.items():
        for bit, _, slots in ReferenceMixer.bits(gram):
            shared_counts.update({(slot, bit): count for slot in slots[:3]})
    costs, all_grams = {}, {gram for text in texts for gram in extract_grams(text)}
    for shard in range(2):
        shard_grams = {
            int.from_bytes(gram): gram
            for gram in all_grams
            if spark_xxhash64(int.from_bytes(gram[2:5])) % 2 == shard
        }
        mixer = ReferenceMixer(shared_counts)
        for pass_index in range(4):
            examples = []
            for key in sorted(
                shard_grams, key=lambda key: spark_xxhash64(key * 4 + pass_index)
            ):
                before, after = (
                    (
                        train_counts[shard_grams[key]] * n_passes
                        + spark_xxhash64(key) % 4
                    )
                    // 4
                    for n_passes in (pass_index, pass_index + 1)
                )
                examples += [(shard_grams[key], after - before)] * (after > before)
            for start in range(0, len(examples), 512):
                mixer.learn(examples[start : start + 512])
        costs |= {gram: mixer.cost(gram) for gram in shard_grams.values()}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        results = collect_by_doc_id(
            context_mixing_scores(
                documents(spark, texts), col("doc_id") < 6, MixerConfig(5, 2, 12)
            )
        )
    expected = [sum(map(costs.get, extract_grams(text))) for text in texts]
    assert [results[doc_id]["bits"] for doc_id in range(len(texts))] == pytest.approx(
        expected, rel=1e-4
    )


def test_license_labels(spark, tmp_path):
    def extract_bigrams(text: str) -> set:
        return set(pairwise(extract_words(text, ALPHANUMERIC_WORD_PATTERN)))

    rng = random.Random(0)
    truncated_notices = [
        " ".join(text.split()[rng.randrange(3) :])
        for _, text in (*LICENSE_TEMPLATES, *LICENSE_PHRASES) * 3
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            rng.choice([".\n", "\n", " and "]).join(rng.sample(truncated_notices, 3))
            for _ in range(200)
        ),
    ]
    results = collect_by_doc_id(
        license_labels(spark, write_tables(tmp_path, documents=[*enumerate(texts)]))
    )
    templates = [(label, extract_bigrams(text)) for label, text in LICENSE_TEMPLATES]
    for doc_id, text in enumerate(texts):
        padded_text = f" {' '.join(extract_words(text, ALPHANUMERIC_WORD_PATTERN))} "
        scores = [
            (label, 1.0)
            for label, phrase in LICENSE_PHRASES
            if f" {phrase.lower()} " in padded_text
        ]
        for block in map(extract_bigrams, re.split(r"(?<=[.!?\n])\n", text or "")):
            matches = [
                (label, template & block, len(template & block) / len(template))
                for label, template in templates
            ]
            matches = [match for match in matches if match[2] >= 0.8]
            scores += [
                (label, score)
                for label, overlap, score in matches
                if not any(
                    overlap < other_overlap
                    or overlap == other_overlap
                    and score < other_score
                    for _, other_overlap, other_score in matches
                )
            ]
        assert results[doc_id]["labels"] == ",".join(
            sorted({label for label, _ in scores})
        )
        assert results[doc_id]["score"] == max(
            (score for _, score in scores), default=0
        )


def test_language_tagging(spark):
    labelled_df = create_df(
        spark,
        [
            (n, generate_prose(n, 300, lang), lang)
            for lang in SYLLABLES
            for n in range(4)
        ],
        DOCUMENTS_SCHEMA,
    )
    tagger = fit_tagger(labelled_df)
    labels = range(len(SYLLABLES))
    transitions = [
        [math.exp(score) for score in row] for row in tagger.crf.transitions.tolist()
    ]

    def compute_potentials(word: str) -> list[float]:
        feature_groups = []
        for size in (1, 2, 3, 4):
            grams = [
                word[start : start + size] for start in range(len(word) - size + 1)
            ]
            feature_groups += [grams] * (size < 4) + [grams[:1], grams[-1:]]
        feature_groups += [
            [""] * (word_hash(word) in lexicon.tolist()) for lexicon in tagger.lexicons
        ]
        features = [
            splitmix64(
                sum(ord(letter) * GAMMA**n for n, letter in enumerate(gram[::-1]))
                % 2**64
                ^ splitmix64(group_id)
            )
            for group_id, grams in enumerate(feature_groups)
            for gram in grams
        ]
        return [
            math.exp(sum(float(row[feature % N_FEATURES]) for feature in features))
            for row in tagger.crf.weights
        ]

    def multiply_and_normalize(*factors: list[float]) -> list[float]:
        products = list(map(math.prod, zip(*factors)))
        return [product / sum(products) for product in products]

    texts = [
        " ".join(
            generate_prose(n, 1 + n % 7, ["de", "en"][n % 3 == 1]) for n in range(size)
        )
        for size in (1, 5, 700)
    ]
    results = collect_by_doc_id(tag_languages(documents(spark, texts), tagger))
    for doc_id, text in enumerate(texts):
        potentials = [compute_potentials(word) for word in re.findall(r"\w+", text)]
        forward, backward = [[1.0] * len(labels)], [[1.0] * len(labels)]
        for left_potential, right_potential in zip(
            potentials[:-1], reversed(potentials)
        ):
            left, right = multiply_and_normalize(
                forward[-1], left_potential
            ), multiply_and_normalize(backward[-1], right_potential)
            forward.append(
                [sum(left[a] * transitions[a][b] for a in labels) for b in labels]
            )
            backward.append(
                [sum(transitions[a][b] * right[b] for b in labels) for a in labels]
            )
        mean_marginals = [
            sum(column) / len(potentials)
            for column in zip(
                *map(multiply_and_normalize, forward, potentials, reversed(backward))
            )
        ]
        assert (
            results[doc_id]["lang_pred"]
            == tagger.languages[mean_marginals.index(max(mean_marginals))]
        )
        assert results[doc_id]["score"] == pytest.approx(max(mean_marginals), abs=1e-4)


def first_failed_rule(line: str) -> str | None:
    n_separators = len(re.findall(r"\s[|»›·•>]\s", line, re.ASCII))
    n_symbols = len(re.findall(r"[#*$%&<>]|[!?](?=[!?])", line))
    failures = {
        "navigation": n_separators >= 2 and len(line) <= 30 * (n_separators + 1),
        "noise": n_symbols >= 3 and n_symbols > 0.08 * len(line),
        "boilerplate": len(line) <= 200
        and any(
            re.search(rf"\b{phrase}\b", line.lower()) for phrase in BOILERPLATE_PHRASES
        ),
        "unpunctuated": extract_words(line) and not set(line) & set(".!?…。！？।؟"),
    }
    return next((rule for rule, failed in failures.items() if failed), None)


def test_line_cleaning(spark):
    rng = random.Random(0)
    sample_lines = [
        *textwrap.wrap(generate_prose(1, 900), 45),
        "a | b | c",
        "### $5!!",
        "Click here.",
        "short",
        "",
        " ",
        "x " * 150,
    ]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *(
            "\n".join(rng.choices(sample_lines, k=rng.randrange(1, 40)))
            for _ in range(300)
        ),
    ]
    results = collect_by_doc_id(clean_lines(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        kept_lines, has_valid_continuation = [], False
        for line in reversed(text.split("\n")):
            rule = first_failed_rule(line)
            keep_line = (
                not rule
                or rule == "unpunctuated"
                and 25 <= len(line) <= 200
                and has_valid_continuation
            )
            kept_lines = [line] * keep_line + kept_lines
            has_valid_continuation = keep_line and bool(extract_words(line))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_positions = {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for n in range(3)
        }
        n_chars = len(text.replace("\n", ""))
        keep_doc = (
            len(words) >= max(50, 2 * len(repeated_positions))
            and (n_chars - len("".join(kept_lines))) / n_chars <= 0.3
        )
        assert (results[doc_id]["clean_text"], results[doc_id]["kept"]) == (
            "\n".join(kept_lines),
            keep_doc,
        )
    assert 50 < sum(row["kept"] for row in results.values()) < 250


def test_source_mixing(spark):
    rng = random.Random(0)
    sources = ["a", "b", "c", None]
    block_size = 16
    rows = [
        (n, "w " * rng.randrange(40), None, rng.choices(sources, [1, 5, 5, 3])[0])
        for n in range(80)
    ]
    weights = dict(zip(sources, [3, 1, 2, 3]))
    caps = {
        source: 2 * sum(len(extract_words(row[1])) for row in rows if row[3] == source)
        for source in sources
    }
    capped_sources = set()
    for _ in sources:
        words_per_weight = (
            0.75 * sum(caps.values()) - sum(map(caps.get, capped_sources))
        ) / sum(map(weights.get, caps.keys() - capped_sources))
        capped_sources = {
            source
            for source in sources
            if caps[source] <= weights[source] * words_per_weight
        }
    blocks = []
    for source in sources:
        stream = [
            (doc_id, epoch, word_index)
            for epoch in (0, 1)
            for doc_id, text, _, doc_source in sorted(
                rows,
                key=lambda row: spark_xxhash64(SEED, bytes([epoch, 0, 0, 0]), row[0]),
            )
            for word_index in range(len(extract_words(text)) * (doc_source == source))
        ][: int(min(caps[source], weights[source] * words_per_weight) + 0.5)]
        blocks.append(
            [
                stream[start : start + block_size]
                for start in range(0, len(stream), block_size)
            ]
        )
    cumulative_blocks = list(accumulate(map(len, blocks)))
    expected = []
    for slot in range(2 ** (n_bits := (cumulative_blocks[-1] - 1).bit_length())):
        bit_reversed_slot = int(f"{slot:0{n_bits}b}"[::-1], 2)
        if bit_reversed_slot < cumulative_blocks[-1]:
            block = blocks[
                sum(end <= bit_reversed_slot for end in cumulative_blocks)
            ].pop(0)
            expected += [(slot, offset, *word) for offset, word in enumerate(block)]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    pieces = collect_sorted_rows(
        mix_sources(
            docs,
            assign_round_robin_weights(docs, [3, 1, 2]),
            1.5,
            block_words=block_size,
        ).pieces
    )
    actual = [
        (slot, offset + n, *doc_epoch, first_word + n)
        for slot, offset, *doc_epoch, first_word, n_words in pieces
        for n in range(n_words)
    ]
    assert capped_sources and sorted(actual) == expected


def test_importance_resampling(spark):
    def hash_to_buckets(text: str | None) -> list[int]:
        hashes = [word_hash(word) for word in extract_words(text)]
        bigram_hashes = [
            1 if a == b else splitmix64(a * GAMMA + b) for a, b in pairwise(hashes)
        ]
        return [
            value % N_BUCKETS
            for value in (*hashes, *bigram_hashes, *[0] * bool(hashes))
        ]

    texts = [
        *(
            generate_prose(seed, 10 * seed + 10, ["en", "de"][seed % 3 == 0])
            for seed in range(60)
        ),
        *EDGE_CASE_TEXTS,
    ]
    raw_counts, target_counts = (
        Counter(bucket for text in corpus for bucket in hash_to_buckets(text))
        for corpus in (texts, texts[:10])
    )
    gumbel_keys = {}
    for doc_id, text in enumerate(texts):
        if buckets := hash_to_buckets(text):
            raw_probs = [
                (raw_counts[bucket] + 1) / (raw_counts.total() + N_BUCKETS)
                for bucket in buckets
            ]
            ratios = (
                (target_counts[bucket] / p + N_BUCKETS)
                / (target_counts.total() + N_BUCKETS)
                for bucket, p in zip(buckets, raw_probs)
            )
            uniform = (
                (spark_xxhash64(SEED, doc_id, text.encode()) % 2**64 >> 12) + 0.5
            ) / 2**52
            gumbel_keys[doc_id] = sum(map(math.log, ratios)) * min(
                256 / len(extract_words(text)), 1
            ) - math.log(-math.log(uniform))
    docs = documents(spark, texts)
    selected_df = resample(docs, docs.filter("doc_id < 10"), k=25).filter("selected")
    top_k_ids = sorted(gumbel_keys, key=gumbel_keys.get)[-25:]
    assert dict(
        collect_sorted_rows(selected_df.select("doc_id", "gumbel_key"))
    ) == pytest.approx({n: gumbel_keys[n] for n in top_k_ids})
