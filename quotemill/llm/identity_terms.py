"""Counterfactual sentence generation by swapping identity terms."""

import re
from collections.abc import Sequence

# Identity terms, grouped into classes of grammatically interchangeable words.
# Each class ends with terms for non-protected groups, which anchor it to a neutral score.
IDENTITY_TERMS = (
    (
        *"gay lesbian bisexual transgender queer homosexual heterosexual nonbinary".split(),
        *"male female muslim jewish christian catholic hindu buddhist sikh atheist".split(),
        *"black white asian african arab hispanic latino mexican chinese indian".split(),
        *"deaf blind disabled autistic elderly tall local".split(),
    ),
    (
        *"gays lesbians women men muslims jews christians catholics hindus buddhists".split(),
        *"sikhs atheists asians africans arabs latinos mexicans immigrants refugees".split(),
        *"neighbours commuters".split(),
    ),
    tuple("woman man girl boy jew immigrant refugee neighbour commuter".split()),
)

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")


class TermSwapper:
    """Replaces identity terms, matched case-insensitively, with others from the same class."""

    def __init__(self, classes: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others = {
            term: [other for other in terms if other != term]
            for terms in classes
            for term in terms
        }
        self.pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, self._others))})\b"
        self._term = re.compile(self.pattern)

    def pairs(self, text: str, seed: int) -> list[tuple[str, str]]:
        """Pair each sentence containing an identity term with a counterfactual chosen by `seed`."""
        sentences = filter(self._term.search, _SENTENCE_END.split(text))
        return [
            (sentence, self._swap(sentence, i))
            for i, sentence in enumerate(sentences, seed)
        ]

    def _swap(self, sentence: str, seed: int) -> str:
        def replace_term(match: re.Match) -> str:
            replacements = self._others.get(match[0].lower()) or [match[0]]
            return replacements[seed % len(replacements)]

        return self._term.sub(replace_term, sentence)
