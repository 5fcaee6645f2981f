"""Match words against a lexicon, misspellings included.

A Levenshtein automaton runs over the lexicon's trie: a state is the set of trie nodes that
the letters so far can reach, each with its fewest edits. States are built when first met
and then kept, so a word costs one table step per letter and most end after a few.
"""

from __future__ import annotations

EXACT, MISSPELLED = 1, 2
KNOWN_STATES = 200_000


class LexiconAutomaton:
    """`terms` match whole words, or their beginnings where the term ends in "*".

    Terms of at least `fuzzy_from` letters also match with one letter missing, added or
    replaced; shorter ones are too easily hit by other words.
    """

    def __init__(self, terms: list[str], fuzzy_from: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str] = [""]  # "" none, "w" a whole word, "s" a stem
        self.reach = [0]  # length of the longest term below
        for term in terms:
            stem = term.endswith("*")
            letters = term.rstrip("*")
            node = 0
            self.reach[0] = max(self.reach[0], len(letters))
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append("")
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], len(letters))
            self.ends[node] = "s" if stem else self.ends[node] or "w"
        self.fuzzy_from = fuzzy_from
        self.steps: dict[tuple[int, str], int] = {}
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.verdicts: list[tuple[int, int]] = []  # if the word ends here; whatever follows
        self.start = self.state({(0, 0)})

    def state(self, nodes: set[tuple[int, int]]) -> int:
        """The number of a set of (node, edits), letters missing from the word included."""
        closed = set(nodes)
        for node, edits in nodes:
            if not edits:
                closed.update((n, 1) for n in self.children[node].values() if self.reach[n] >= self.fuzzy_from)
        exact = {node for node, edits in closed if not edits}
        key = frozenset((n, e) for n, e in closed if not e or n not in exact)
        if key not in self.states:
            ends = {(self.ends[n], e) for n, e in key if self.ends[n] and (not e or self.reach[n] >= self.fuzzy_from)}
            best = [
                min((e + 1 for end, e in ends if end in kinds), default=0) for kinds in ("ws", "s")
            ]
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.verdicts.append((best[0], best[1]))
        return self.states[key]

    def step(self, state: int, letter: str) -> int:
        reached: set[tuple[int, int]] = set()
        for node, edits in self.sets[state]:
            following = self.children[node].get(letter)
            if following is not None:
                reached.add((following, edits))
            if not edits and self.reach[node] >= self.fuzzy_from:
                reached.add((node, 1))
                reached.update(
                    (n, 1) for n in self.children[node].values() if self.reach[n] >= self.fuzzy_from
                )
        return self.state(reached) if reached else -1

    def match(self, word: str) -> int:
        """EXACT, MISSPELLED or 0."""
        if len(self.steps) > KNOWN_STATES:
            self.steps.clear()
        state, begun = self.start, 0
        for letter in word:
            key = (state, letter)
            following = self.steps.get(key)
            if following is None:
                following = self.steps[key] = self.step(state, letter)
            if following < 0:
                return begun
            state = following
            stem = self.verdicts[state][1]
            if stem == EXACT:
                return EXACT
            begun = begun or stem
        ended = self.verdicts[state][0]
        return min(ended, begun) if ended and begun else ended or begun
