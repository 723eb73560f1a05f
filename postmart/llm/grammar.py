"""Re-Pair grammar compression of token ids, with random access.

Frequent pairs of neighbouring symbols are replaced by new symbols, pass after pass, until none is
frequent.
Each new symbol stands for one pair (its rule) and knows how many ids it expands to, so a
range of ids is decoded without expanding what lies before it.  A pass replaces many
pairs at once: where two replacements overlap, the more frequent pair wins, and among equally
frequent ones a hash decides, so that repeated texts shrink everywhere at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: How often a pair must occur to become a rule.
LEAST_USES = 16
_TABLE_BITS = 18
#: Expansions of up to so many ids are copied as a whole.
_COPIED_IDS = 64


@dataclass
class Grammar:
    """Symbols below ``first_rule`` are ids; symbol ``first_rule + k`` expands to rule k's pair."""

    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    first_rule: int


def compress(ids: np.ndarray, barrier: int, least_uses: int = LEAST_USES) -> Grammar:
    """Compress ids (all at most ``barrier``).  The id ``barrier`` never enters a rule.

    A pair only becomes frequent next to a new symbol.  So after the first pass only pairs that were
    frequent before, or touch a new symbol, are looked at.
    """
    first_rule = barrier + 1
    symbols = ids.astype(np.uint32)
    left, right = [np.empty(0, np.uint32)], [np.empty(0, np.uint32)]
    total = first_rule
    salt, idle = 0, 0
    live = np.ones(len(symbols), bool)
    # Pairs that share a table slot can hide one another, so a pass without rules is tried again
    # with another hash.
    while idle < 2:
        salt += 1
        idle += 1
        live[-1:] = False
        at = np.flatnonzero(live)
        if not len(at):
            break
        a, b = symbols[at], symbols[at + 1]
        slot = a * np.uint32(0x9E3779B1)
        slot ^= (b + np.uint32(salt)) * np.uint32(0x85EBCA77)
        slot ^= slot >> np.uint32(15)
        slot *= np.uint32(0xC2B2AE35)
        slot = (slot >> np.uint32(32 - _TABLE_BITS)).astype(np.intp)
        uses = np.bincount(slot, minlength=1 << _TABLE_BITS)
        often = (uses >= least_uses)[slot] & (a != barrier) & (b != barrier)
        live[at[~often]] = False
        at, a, b, slot = at[often], a[often], b[often], slot[often]
        # Each table slot stands for one pair: the last one seen there.
        owner = np.zeros(1 << _TABLE_BITS, np.int64)
        owner[slot] = np.arange(len(at))
        own = owner[slot]
        same = np.flatnonzero((a == a[own]) & (b == b[own]))
        # In a run of one symbol every other pair counts, as the pairs overlap.
        first = np.ones(len(same), bool)
        first[1:] = (at[same[1:]] != at[same[:-1]] + 1) | (slot[same[1:]] != slot[same[:-1]])
        place = np.arange(len(same))
        same = same[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
        uses = np.bincount(slot[same], minlength=1 << _TABLE_BITS)
        same = same[uses[slot[same]] >= least_uses]
        weight = (uses[slot[same]] << _TABLE_BITS) + slot[same]
        touching = at[same[1:]] == at[same[:-1]] + 1
        wins = np.ones(len(same), bool)
        wins[1:] &= ~touching | (weight[1:] > weight[:-1])
        wins[:-1] &= ~touching | (weight[:-1] >= weight[1:])
        same = same[wins]
        kept = np.bincount(slot[same], minlength=1 << _TABLE_BITS) >= least_uses
        same = same[kept[slot[same]]]
        if not len(same):
            continue
        idle = 0
        number = np.cumsum(kept) - 1
        rules = owner[kept]
        left.append(a[rules])
        right.append(b[rules])
        stays = np.ones(len(symbols), bool)
        stays[at[same] + 1] = False
        symbols[at[same]] = (number[slot[same]] + total).astype(np.uint32)
        live[at[same]] = True
        live[np.maximum(at[same] - 1, 0)] = True
        before = at[same[at[same] > 1]] - 2  # where a merged pair came just before
        live[before[~stays[before + 1]]] = True
        symbols, live = symbols[stays], live[stays]
        total += len(rules)
    lefts, rights = np.concatenate(left), np.concatenate(right)
    return Grammar(symbols, lefts, rights, _expansion_lengths(lefts, rights, first_rule), first_rule)


def _expansion_lengths(left: np.ndarray, right: np.ndarray, first_rule: int) -> np.ndarray:
    """Ids that each rule expands to.  Rules only use earlier rules."""
    lengths = np.full(len(left), 2, np.int64)
    while len(left):
        sides = [np.where(s >= first_rule, lengths[np.maximum(s.astype(np.int64) - first_rule, 0)], 1) for s in (left, right)]
        new = sides[0] + sides[1]
        if np.array_equal(new, lengths):
            break
        lengths = new
    return lengths.astype(np.uint32)


def _one_level(symbols: np.ndarray, grammar: Grammar, longer_than: int = 1) -> np.ndarray | None:
    """Replace every rule of more than so many ids by its pair; None if there is no such rule."""
    nested = symbols >= grammar.first_rule
    rule = np.where(nested, symbols, grammar.first_rule).astype(np.intp) - grammar.first_rule
    if longer_than > 1 and len(grammar.lengths):
        nested &= grammar.lengths[rule] > longer_than
    if not nested.any():
        return None
    at = np.cumsum(nested) - nested + np.arange(len(symbols))
    out = np.empty(len(symbols) + int(nested.sum()), np.uint32)
    out[at] = symbols
    out[at[nested]] = grammar.left[rule[nested]]
    out[at[nested] + 1] = grammar.right[rule[nested]]
    return out


def expand(symbols: np.ndarray, grammar: Grammar) -> np.ndarray:
    """The ids that a run of symbols stands for.

    Long rules are taken apart first.  The expansions of the short ones are worked out once and then copied
    to wherever they occur.
    """
    while (longer := _one_level(symbols, grammar, _COPIED_IDS)) is not None:
        symbols = longer
    short = np.flatnonzero(grammar.lengths <= _COPIED_IDS)
    table = (short + grammar.first_rule).astype(np.uint32)
    while (longer := _one_level(table, grammar)) is not None:
        table = longer
    lengths = np.zeros(len(grammar.lengths), np.int64)
    lengths[short] = grammar.lengths[short]
    begins = np.cumsum(lengths) - lengths
    nested = np.flatnonzero(symbols >= grammar.first_rule)
    rule = symbols[nested].astype(np.intp) - grammar.first_rule
    # Single ids are copied from the symbols, which follow the expansions in one table.
    counts = np.ones(len(symbols), np.int64)
    source = len(table) + np.arange(len(symbols))
    counts[nested], source[nested] = lengths[rule], begins[rule]
    ends = np.cumsum(counts)
    places = np.repeat(source - ends + counts, counts)
    places += np.arange(len(places))
    return np.concatenate([table, symbols])[places]


def expand_range(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive), expanding only the symbols that cover them."""
    lengths = np.ones(len(grammar.symbols), np.int64)
    nested = grammar.symbols >= grammar.first_rule
    lengths[nested] = grammar.lengths[grammar.symbols[nested] - np.uint32(grammar.first_rule)]
    ends = np.cumsum(lengths)
    first = int(np.searchsorted(ends, start, side="right"))
    last = int(np.searchsorted(ends, stop, side="left"))
    before = int(ends[first - 1]) if first else 0
    return expand(grammar.symbols[first : last + 1], grammar)[start - before : stop - before]
