"""Hash families for MinHash, plus set fingerprints and bitmasks."""

# The affine MinHash family: (a * x + 3) mod m, where a ranges over the 102 primes from 7 to 577, excluding 337.
AFFINE_MULTIPLIERS = tuple(
    a for a in range(7, 578) if a != 337 and all(a % divisor for divisor in range(2, a))
)
AFFINE_OFFSET = 3


def affine_hashes(index: str, modulus: int, num_hashes: int) -> list[str]:
    """Return the first ``num_hashes`` affine hash expressions for a dense index less than ``modulus``."""
    if num_hashes > len(AFFINE_MULTIPLIERS):
        raise ValueError(
            f"The affine family has {len(AFFINE_MULTIPLIERS)} hashes, not {num_hashes}"
        )
    return [
        f"({a} * {index} + {AFFINE_OFFSET}) % {modulus}"
        for a in AFFINE_MULTIPLIERS[:num_hashes]
    ]


def salted_hashes(value: str, num_hashes: int) -> list[str]:
    """Return ``num_hashes`` independent 64-bit hash expressions for a value of any type."""
    return [f"xxhash64({value}, {salt})" for salt in range(num_hashes)]


def uniform_hash(value: str, seed: int) -> str:
    """Hash a value and seed to a deterministic pseudorandom number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({value}, {seed}), 11) / {2**53}D)"


def table_fingerprint(*columns: str) -> str:
    """An aggregate that names a set of distinct rows by 128 bits, in hexadecimal, whatever their order."""
    halves = (
        f"lpad(hex(nvl(bit_xor(xxhash64({salt}, {', '.join(columns)})), 0)), 16, '0')"
        for salt in (1, 2)
    )
    return f"lower(concat({', '.join(halves)}))"


def mask_bit(value: str, word_idx: int, num_words: int) -> str:
    """Return one 64-bit word of a ``num_words``-word bitmask in which the value's hash sets a single bit."""
    return f"IF(pmod(shiftright(hash({value}), 6), {num_words}) = {word_idx}, shiftleft(1L, hash({value}) & 63), 0L)"
