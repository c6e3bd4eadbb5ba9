"""PII redaction and sanitisation of terms that could disclose protected entities (Sánchez and Batet, 2016).

Protected entities are the identifiers detected by `identifiers` plus any words listed in the policy. An entity c has
information content IC(c) = -log P(c), of which a term t reveals the pointwise mutual information PMI(c; t) =
log P(c | t) - log P(c). A term whose PMI is close to IC(c) discloses the entity even if it is masked or absent.
Such a term is generalised to its prefix, or removed if the prefix also discloses an entity.

Probabilities are estimated over the deduplicated corpus. A term and an entity co-occur if they appear in the same text,
at any distance. Terms that occur too often in texts without entities to disclose any are pruned before pairing.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import to_python_list
from martwright.llm.identifiers import Span, normalise_identifier, find_identifier_spans
from martwright.llm.tasks import as_text, map_texts, row_key, broadcast_with_code
from martwright.llm.words import (
    COUNTING_SLICE_BYTES,
    hash_strings,
    tokenise_lexical,
    prefix_stems,
    document_frequencies,
)
from martwright.operators.frames import strings_to_dataframe
from martwright.operators.joins import Lookup, join_lookup
from martwright.operators.tiles import join_tiled
from martwright.runtime import (
    SizedDataFrame,
    materialize,
    materialize_with_count,
    stage,
)

TERM, PROTECTED = "term", "protected"

_FILTER_BITS = 26
# Sampling one in this many texts is enough to prune common words. The value does not affect the results.
_SCREENING_PARTITIONS = 16
# Prevents floating-point error from pruning a term that is exactly at the threshold.
_TOLERANCE = 1e-9
_COUNTS_SCHEMA = "term string, texts bigint"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SANITISED_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint>>, text string"
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected words and the thresholds at which a term counts as disclosing an entity.

    `protected_words` is a small set of lower-case words, such as diagnoses, treated as entities alongside identifiers.
    A term is sanitised if it reveals at least the fraction `disclosure` of an entity's information content and
    co-occurs with it in at least `min_contexts` distinct contexts. A context consists of the words within `reach` of
    the term and those within `reach` of the entity, so a passage duplicated across texts counts once.
    """

    protected_words: frozenset[str] = frozenset()
    disclosure: float = 0.98
    reach: int = 8
    min_contexts: int = 3
    general_letters: int = 3


def learn_disclosures(
    corpus: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Return each `term` to sanitise, with its `kind`, `replacement` and maximum PMI with an entity (`bits`).

    Entities are counted by hash. Duplicate texts count once, and null and empty texts count as a single text with no
    words. An empty corpus returns only the protected words.
    """
    spark, (texts, num_texts) = corpus.sparkSession, _deduplicate_texts(
        corpus.select(as_text(text_column).alias("text"))
    )
    mentions = stage(
        map_texts(
            texts,
            partial(_extract_entity_mentions, policy=policy),
            "key bigint, entity bigint, around bigint",
        )
    )
    entity_counts = mentions.groupBy("entity").agg(F.count("*").alias("with_entity"))
    entity_counts = Lookup.measured(
        entity_counts.filter(F.col("with_entity") >= policy.min_contexts)
    )
    mentions = materialize(join_lookup(mentions, entity_counts, ["entity"]))
    entity_text_keys = Lookup.measured(mentions.select("key").distinct())
    entity_texts = join_lookup(texts, entity_text_keys, ["key"])

    candidates = _find_candidate_disclosures(
        SizedDataFrame(texts, num_texts), entity_text_keys, policy
    )
    term_contexts = _scan_with_bloom_filter(
        entity_texts,
        candidates.rows,
        partial(_extract_term_contexts, policy=policy),
        "key bigint, term string, passage bigint",
    )
    term_contexts = materialize(join_lookup(stage(term_contexts), candidates, ["term"]))
    pairs = join_tiled(mentions, term_contexts, "key").groupBy(
        "entity", "term", "with_entity", "with_term"
    )
    pairs = pairs.agg(
        F.count("*").alias("together"),
        F.count_distinct("around", "passage").alias("contexts"),
    )
    frequent_pairs = pairs.filter(F.col("contexts") >= policy.min_contexts)

    information_content = F.log2(F.lit(num_texts) / F.col("with_entity"))
    pmi = information_content + F.log2(F.expr("together / with_term"))
    disclosures = frequent_pairs.filter(pmi >= policy.disclosure * information_content)
    disclosures = materialize(disclosures.groupBy("term").agg(F.max(pmi).alias("bits")))
    is_prefix = F.col("term").endswith("*")
    disclosing_prefixes = Lookup.measured(
        disclosures.filter(is_prefix).selectExpr("term AS general", "true AS discloses")
    )
    terms = disclosures.filter(~is_prefix).withColumn(
        "general", F.expr(f"left(term, {policy.general_letters}) || '*'")
    )
    can_generalise = F.col("discloses").isNull() & (
        F.length("term") > policy.general_letters
    )
    learned_terms = join_lookup(terms, disclosing_prefixes, ["general"], "left").select(
        "term",
        F.lit(TERM).alias("kind"),
        F.when(can_generalise, F.col("general")).otherwise("").alias("replacement"),
        "bits",
    )
    protected_terms = strings_to_dataframe(
        spark, "term", sorted(policy.protected_words)
    )
    return materialize(
        learned_terms.union(
            protected_terms.select(
                "term", F.lit(PROTECTED), F.lit(_mask_token(PROTECTED)), F.lit(None)
            )
        )
    )


def sanitise(
    docs: DataFrame,
    disclosures: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Redact each text in full and add `spans`, the replaced ranges of the original text sorted by start offset.

    Identifiers are masked by kind, such as `[EMAIL]`, and terms in `disclosures` get their replacement. Overlapping
    identifiers are all listed but share one mask. Texts without spans, including null and empty ones, are unchanged.
    Duplicate rows and null ids are processed normally, and empty input gives empty output. Other columns pass
    through, except that an existing `spans` column is overwritten.

    Only candidate term offsets are shuffled. The texts are shuffled only if the offsets are too large to broadcast.
    """
    keyed = docs.select(
        row_key(id_column, text_column).alias("key"),
        F.col(text_column).alias("text"),
        F.struct("*").alias("row"),
    )
    candidate_schema = (
        "key struct<id: bigint, text: bigint>, term string, start bigint, end bigint"
    )
    candidates = stage(
        _scan_with_bloom_filter(
            keyed.drop("row"), disclosures, _find_terms, candidate_schema
        )
    )
    matches = join_lookup(
        candidates,
        Lookup.measured(disclosures.select("term", "kind", "replacement")),
        ["term"],
    )
    edits = matches.groupBy("key").agg(
        F.collect_set(F.struct("kind", "start", "end", "replacement")).alias("edits")
    )

    redacted_col = F.arrow_udf(_redact_texts, _SANITISED_SCHEMA)(
        as_text("text"), "edits"
    )
    redacted_df = join_lookup(keyed, Lookup.measured(edits), ["key"], "left").select(
        "row", redacted_col.alias("new")
    )
    columns = {name: F.col("row")[name] for name in docs.drop("spans").columns}
    columns |= {
        text_column: F.coalesce("new.text", columns[text_column]),
        "spans": F.col("new.spans"),
    }
    return redacted_df.select(*(column.alias(name) for name, column in columns.items()))


class _TermBloomFilter:
    """A single-hash Bloom filter with a fixed size of 8 MiB. A downstream join removes false positives."""

    def __init__(self, terms: DataFrame) -> None:
        def compute_bit_positions(values: pa.Array) -> pa.Array:
            return pa.array(_TermBloomFilter._places(values))

        bits = terms.select(
            F.arrow_udf(compute_bit_positions, "bigint")("term").alias("place")
        )
        words = (
            bits.groupBy(F.expr("place div 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))"))
            .toArrow()
        )
        self._words = np.zeros(1 << _FILTER_BITS - 6, np.int64)
        self._words[words[0].to_numpy()] = words[1].to_numpy()
        self.is_empty = not len(words)

    def admits(self, terms: pa.Array) -> np.ndarray:
        positions = self._places(terms)
        return (self._words[positions // 64] >> positions % 64 & 1).astype(bool)

    @staticmethod
    def _places(terms: pa.Array) -> np.ndarray:
        return (hash_strings(terms) >> 64 - _FILTER_BITS).astype(np.int64)


def _scan_with_bloom_filter(
    texts: DataFrame, terms: DataFrame, scan: partial, schema: str
) -> DataFrame:
    """Apply `scan` to the texts with a broadcast Bloom filter of `terms`. Skip the scan if there are no terms."""
    broadcast_filter = broadcast_with_code(
        texts.sparkSession, term_filter := _TermBloomFilter(terms)
    )
    matches = map_texts(
        texts,
        lambda batch: scan(batch, broadcast_filter.value),
        schema,
        COUNTING_SLICE_BYTES,
    )
    return matches.limit(0) if term_filter.is_empty else matches


def _deduplicate_texts(texts: DataFrame) -> SizedDataFrame:
    """Deduplicate on `text` and add its hash as `key`. Only duplicates are shuffled if their keys can be broadcast."""
    keyed = texts.select(F.xxhash64("text").alias("key"), "text")
    key_counts, num_distinct = materialize_with_count(keyed.groupBy("key").count())
    flagged = join_lookup(
        keyed, Lookup.measured(key_counts.filter("count > 1")), ["key"], "left"
    )
    deduplicated = flagged.filter("count IS NULL").union(
        flagged.filter("count IS NOT NULL").distinct()
    )
    return SizedDataFrame(deduplicated.drop("count"), num_distinct)


def _find_candidate_disclosures(
    texts: SizedDataFrame, entity_text_keys: Lookup, policy: SanitisationPolicy
) -> Lookup:
    """Return each `term` that may disclose an entity, with its corpus-wide document frequency as `with_term`.

    `entity_text_keys` identifies the texts that contain entities. The upper bound on disclosure assumes that all such
    texts containing a term share one entity, which is as rare as `min_contexts` allows. A term that is too frequent
    under this bound in a sample is also too frequent in the full corpus. Scanning a sample along with the entity texts
    therefore prunes common words without false negatives, and only the remaining terms are counted in every text.
    """
    min_fraction = (policy.min_contexts / max(texts.size, 1)) ** max(
        1 - policy.disclosure, 0
    ) - _TOLERANCE
    entity_flags = Lookup(
        entity_text_keys.rows.withColumn("holds", F.lit(True)), entity_text_keys.size
    )
    flagged = join_lookup(texts.rows, entity_flags, ["key"], "left").fillna(
        False, "holds"
    )
    sample = flagged.filter(
        F.col("holds") | (F.col("key") % _SCREENING_PARTITIONS == 0)
    )
    candidates = map_texts(
        sample,
        partial(_count_terms_by_entity_presence, policy=policy),
        f"{_COUNTS_SCHEMA}, holds boolean",
        COUNTING_SLICE_BYTES,
    )
    candidates = candidates.groupBy("term").agg(
        F.expr("sum(if(holds, texts, 0)) AS held"), F.sum("texts").alias("with_term")
    )
    may_disclose = (F.col("held") >= policy.min_contexts) & (
        F.col("held") >= min_fraction * F.col("with_term")
    )
    candidates = materialize(candidates.filter(may_disclose).drop("with_term"))

    counts = _scan_with_bloom_filter(
        texts.rows, candidates, partial(_count_terms, policy=policy), _COUNTS_SCHEMA
    )
    counts = (
        counts.groupBy("term")
        .agg(F.sum("texts").alias("with_term"))
        .join(candidates, "term")
    )
    return Lookup.measured(counts.filter(may_disclose).drop("held"))


def _count_terms_by_entity_presence(
    batch: pa.RecordBatch, policy: SanitisationPolicy
) -> pa.RecordBatch:
    """Compute document frequencies of all terms, separately for texts with and without an entity."""

    def count_group(has_entity: bool) -> pa.RecordBatch:
        counts = _count_terms(
            batch.filter(pc.equal(batch["holds"], has_entity)), None, policy
        )
        return counts.append_column("holds", pa.repeat(has_entity, len(counts)))

    return pa.concat_batches(
        [count_group(has_entity) for has_entity in batch["holds"].unique().to_pylist()]
    )


def _count_terms(
    batch: pa.RecordBatch, wanted: _TermBloomFilter | None, policy: SanitisationPolicy
) -> pa.RecordBatch:
    words = tokenise_lexical(batch["text"])
    codes, vocabulary = words.numbered()
    forms = vocabulary, prefix_stems(vocabulary, policy.general_letters)
    counts = pa.concat_batches(
        [document_frequencies(words.owners, codes, form) for form in forms]
    )
    return counts.filter(wanted.admits(counts["term"])) if wanted else counts


def _find_terms(batch: pa.RecordBatch, wanted: _TermBloomFilter) -> pa.RecordBatch:
    words = tokenise_lexical(batch["text"])
    codes, vocabulary = words.numbered()
    matches = np.flatnonzero(wanted.admits(vocabulary)[codes])
    row_indices = words.owners[matches]
    char_offsets = [
        words.code_points(offsets[matches], row_indices)
        for offsets in (words.starts, words.ends)
    ]
    columns = [
        batch["key"].take(row_indices),
        vocabulary.take(codes[matches]),
        *char_offsets,
    ]
    return pa.record_batch(columns, ["key", "term", "start", "end"])


class _ParsedTexts:
    """Tokenised texts and their `mentions`, as rows of (text index, entity hash, start word, exclusive end word)."""

    def __init__(self, texts: pa.Array, policy: SanitisationPolicy) -> None:
        self.words = words = tokenise_lexical(texts)
        self.codes, self.distinct = words.numbered()
        self.masked = np.zeros(len(self.codes), bool)
        starts, ends = (
            words.code_points(offsets, words.owners)
            for offsets in (words.starts, words.ends)
        )
        protected_vocab_mask = pc.is_in(
            self.distinct, pa.array(list(policy.protected_words), pa.string())
        )
        is_protected = protected_vocab_mask.to_numpy(zero_copy_only=False)[self.codes]
        first_mentions = {}
        for row, (text, row_start, row_end) in enumerate(
            zip(to_python_list(texts), words.bounds, words.bounds[1:])
        ):
            protected_spans = [
                Span(PROTECTED, starts[i], ends[i])
                for i in row_start + np.flatnonzero(is_protected[row_start:row_end])
            ]
            for kind, start, end in find_identifier_spans(text) + protected_spans:
                word_range = bisect_right(ends, start, row_start, row_end), bisect_left(
                    starts, end, row_start, row_end
                )
                self.masked[slice(*word_range)] = True
                first_mentions.setdefault(
                    (
                        row,
                        _hash(f"{kind} {normalise_identifier(kind, text[start:end])}"),
                    ),
                    word_range,
                )
        self.mentions = np.array(
            [mention + word_range for mention, word_range in first_mentions.items()],
            np.int64,
        ).reshape(-1, 4)
        hashes = np.where(
            self.masked, 0, hash_strings(self.distinct).view(np.int64)[self.codes]
        )
        self._sums = np.append(0, hashes.cumsum())
        self._reach = policy.reach

    def passages(
        self, row_indices: np.ndarray, range_starts: np.ndarray, range_ends: np.ndarray
    ) -> np.ndarray:
        """Hash the unmasked words in each word range and its surrounding context window."""
        window_starts = np.maximum(
            range_starts - self._reach, self.words.bounds[row_indices]
        )
        window_ends = np.minimum(
            range_ends + self._reach, self.words.bounds[row_indices + 1]
        )
        return self._sums[window_ends] - self._sums[window_starts]


def _extract_entity_mentions(
    batch: pa.RecordBatch, policy: SanitisationPolicy
) -> pa.RecordBatch:
    """Return one row per text and entity, with the context hash of the first mention as `around`."""
    batch = (
        batch
        if policy.protected_words
        else batch.filter(_may_contain_identifier(batch["text"]))
    )
    parsed = _ParsedTexts(batch["text"], policy)
    row_indices, entities, starts, ends = parsed.mentions.T
    context_hashes = parsed.passages(row_indices, starts, ends)
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "entity": entities,
            "around": context_hashes,
        }
    )


def _extract_term_contexts(
    batch: pa.RecordBatch, wanted: _TermBloomFilter, policy: SanitisationPolicy
) -> pa.RecordBatch:
    """Return one row per text and term that passes the Bloom filter.

    `passage` is the context hash of the term's first occurrence outside an entity, or null if there is none.
    """
    parsed = _ParsedTexts(batch["text"], policy)
    row_indices = parsed.words.owners
    codes = parsed.codes
    masked = parsed.masked

    def extract_contexts(forms: pa.Array) -> pa.RecordBatch:
        terms = forms.dictionary_encode()
        term_ids = terms.indices.fill_null(-1).to_numpy()[codes]
        matches = np.flatnonzero(
            np.append(wanted.admits(terms.dictionary), False)[term_ids]
        )
        matches = matches[masked[matches].argsort(kind="stable")]
        matches = matches[
            np.unique(
                row_indices[matches] << 32 | term_ids[matches], return_index=True
            )[1]
        ]
        context_hashes = pa.array(
            parsed.passages(row_indices[matches], matches, matches + 1),
            mask=masked[matches],
        )
        columns = [
            batch["key"].take(row_indices[matches]),
            forms.take(codes[matches]),
            context_hashes,
        ]
        return pa.record_batch(columns, ["key", "term", "passage"])

    return pa.concat_batches(
        [
            extract_contexts(parsed.distinct),
            extract_contexts(prefix_stems(parsed.distinct, policy.general_letters)),
        ]
    )


def _redact_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
    """Return the spans and redacted text for each row. The text is null if there are no spans."""
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    for row in pc.indices_nonzero(
        pc.or_(_may_contain_identifier(texts), edits.is_valid())
    ).to_pylist():
        spans[row], redacted[row] = _redact_text(
            texts[row].as_py(), edits[row].as_py() or []
        )
    columns = [pa.array(spans, pa.list_(_SPAN_TYPE)), pa.array(redacted, pa.string())]
    return pa.StructArray.from_arrays(columns, ["spans", "text"])


def _redact_text(text: str, edits: list[dict]) -> tuple[list[Span], str | None]:
    identifiers = find_identifier_spans(text)
    replacements = {span: _mask_token(span.kind) for span in identifiers}
    running_max_end = list(
        accumulate((span.end for span in identifiers), max, initial=0)
    )
    for edit in edits:
        if (
            running_max_end[
                bisect_left(identifiers, edit["end"], key=lambda span: span.start)
            ]
            <= edit["start"]
        ):
            replacements[Span(edit["kind"], edit["start"], edit["end"])] = edit[
                "replacement"
            ]

    spans = sorted(replacements, key=lambda span: span.start)
    parts = []
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], replacements[span]
        cursor = max(cursor, span.end)
    return spans, "".join([*parts, text[cursor:]]) if spans else None


def _may_contain_identifier(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, "[0-9@]")


def _mask_token(kind: str) -> str:
    return f"[{kind.upper()}]"


def _hash(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode()) >> 1
