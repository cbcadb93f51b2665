"""Which trigrams a text must hold for a regular expression to match it.

The answer is a Boolean query in disjunctive form: a list of clauses, each a set
of lower-case trigrams. A text can match only if it holds every trigram of at
least one clause. An empty clause means that the expression asks for no trigram,
so every text has to be searched.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser as parser

# A character class with more members, or an expression with more spellings, counts as unknown.
MOST_MEMBERS = 4
MOST_SPELLINGS = 64
GAP = "\0"  # stands for text that is not known


def _members(items: list) -> set[str]:
    """The lower-case members of a character class; just ``GAP`` if there are many."""
    found = set()
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(chr(value).lower())
        elif kind is op.RANGE and value[1] - value[0] < 2 * MOST_MEMBERS:
            found.update(chr(c).lower() for c in range(value[0], value[1] + 1))
        else:
            return {GAP}
    return found if len(found) <= MOST_MEMBERS else {GAP}


def _spellings(parsed) -> set[str]:
    """Every way to spell what ``parsed`` matches, with ``GAP`` for unknown parts."""
    whole = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            part = {chr(value).lower()}
        elif kind is op.IN:
            part = _members(value)
        elif kind is op.SUBPATTERN:
            part = _spellings(value[-1])
        elif kind is op.BRANCH:
            part = set().union(*map(_spellings, value[1]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, inner = value
            once = _spellings(inner)
            if most == 1:
                part = once if least else once | {""}
            else:
                part = {s + GAP + s for s in once} if least else {GAP}
        elif kind is op.AT:
            part = {""}
        else:
            part = {GAP}
        if len(part) * len(whole) > MOST_SPELLINGS:
            part = {GAP}
        whole = {a + b for a, b in product(whole, part)}
    return whole


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The clauses for ``pattern``, which must mean the same to Python and to Java.

    Neighbouring trigrams say nearly the same, so every second one is taken.
    Clauses that another one makes superfluous are left out.
    """
    clauses = {
        frozenset(run[i : i + 3] for run in spelling.split(GAP) for i in range(0, len(run) - 2, 2))
        for spelling in _spellings(parser.parse(pattern))
    }
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)
