"""Order MinHash (Marçais et al., Bioinformatics 2019): LSH fingerprints for edit distance.

Plain MinHash treats a text as a set, so it ignores both reordering and repetition. Order MinHash
tags each k-mer with its occurrence number. Each fingerprint slot then selects the lowest-ranked
k-mers under a permutation and hashes them in text order.

The permutations are rotations of a single hash function: the k-mers are sorted once into a hash
ring, and each slot reads from its own offset. Everything is a column expression with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import WORD, sanitize_text, select_texts
from footfall.llm.expressions import count_leading, let

CHARACTER = r"(?s)."

# Each k-mer is packed into a long: hash in the upper 32 bits, position in the lower 32.
_HALF_BITS = 32
_UPPER_HALF_MASK = -1 << _HALF_BITS


def fingerprint(
    text: Column | str,
    kmer_size: int = 2,
    kmers_per_slot: int = 2,
    slots: int = 64,
    unit: str = WORD,
) -> Column:
    """Return an array of ``slots`` integers, each hashing ``kmers_per_slot`` k-mers in text order.

    A k-mer is ``kmer_size`` consecutive matches of ``unit``, such as words or :data:`CHARACTER`.
    A shorter text forms a single k-mer, so null, empty and blank texts have the same fingerprint.
    """

    def build_sorted_kmers(tokens: Column) -> Column:
        def encode_kmer(position: Column) -> Column:
            kmer_hash = F.xxhash64(
                *(F.get(tokens, position + i) for i in range(kmer_size))
            )
            return _pack_hash_and_position(kmer_hash, position)

        last_start = F.greatest(F.size(tokens) - kmer_size, F.lit(0))
        return F.sort_array(F.transform(F.sequence(F.lit(0), last_start), encode_kmer))

    def hash_slots(ring: Column) -> Column:
        points = F.array(
            *(F.lit((slot << 64) // slots - (1 << 63)) for slot in range(slots))
        )
        size = F.size(ring)
        starts = F.transform(
            points, lambda p: count_leading(size, lambda i: F.get(ring, i) < p)
        )
        return F.transform(
            starts, lambda start: _hash_in_text_order(ring, start, kmers_per_slot)
        )

    kmers = let(
        F.regexp_extract_all(sanitize_text(text), F.lit(unit), 0), build_sorted_kmers
    )
    return let(F.sort_array(let(kmers, _rehash_repeated_kmers)), hash_slots)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots in which two fingerprints match, from 0 to 1."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def as_hex(slots: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per slot."""

    def format_slot(slot: Column) -> Column:
        return F.lpad(F.hex(slot.bitwiseAND(~_UPPER_HALF_MASK)), 8, "0")

    return F.lower(F.array_join(F.transform(slots, format_slot), ""))


def fingerprint_documents(documents: DataFrame, **options: int | str) -> DataFrame:
    """Return each row's ``doc_id`` and :func:`fingerprint`, preserving duplicate rows.

    Texts are not truncated, and k-mers with colliding hashes count as occurrences of the same
    k-mer. Rows without a ``doc_id`` and extra columns are ignored. Empty input returns no rows.
    """
    return select_texts(documents).select(
        "doc_id", fingerprint("text", **options).alias("fingerprint")
    )


def _pack_hash_and_position(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(_UPPER_HALF_MASK).bitwiseOR(position.cast("long"))


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash each repeat of a k-mer with its occurrence number. ``kmers`` must be sorted."""

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        kmer_hash = F.shiftright(kmer, _HALF_BITS)

        def matches_previous(offset: Column | int) -> Column:
            return (
                F.shiftright(F.get(kmers, index - (offset + 1)), _HALF_BITS)
                == kmer_hash
            )

        rehashed = F.xxhash64(kmer_hash, count_leading(index, matches_previous))
        return F.when(
            matches_previous(0),
            _pack_hash_and_position(rehashed, kmer.bitwiseAND(~_UPPER_HALF_MASK)),
        ).otherwise(kmer)

    return F.transform(kmers, rehash_if_repeated)


def _hash_in_text_order(ring: Column, start: Column, kmers_per_slot: int) -> Column:
    selected = [F.get(ring, (start + i) % F.size(ring)) for i in range(kmers_per_slot)]
    swapped = [
        F.shiftleft(k, _HALF_BITS).bitwiseOR(F.shiftrightunsigned(k, _HALF_BITS))
        for k in selected
    ]
    return F.hash(
        F.transform(
            F.sort_array(F.array(*swapped)), lambda k: F.shiftleft(k, _HALF_BITS)
        )
    )
