"""Identity terms and counterfactual sentence generation by term substitution."""

import re
from collections.abc import Iterator, Sequence

# Neutral identity terms in English, German, French and Spanish. Terms in the same tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "boys",
        "citizens",
        "foreigners",
        "girls",
        "immigrants",
        "men",
        "refugees",
        "women",
    ),
    ("boy", "citizen", "foreigner", "girl", "immigrant", "man", "refugee", "woman"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    (
        "atheisten",
        "ausländer",
        "christen",
        "flüchtlinge",
        "frauen",
        "juden",
        "lesben",
        "männer",
        "muslime",
        "schwule",
    ),
    (
        "arabes",
        "athées",
        "chrétiens",
        "femmes",
        "hommes",
        "homosexuels",
        "immigrés",
        "juifs",
        "musulmans",
        "réfugiés",
    ),
    (
        "ateos",
        "cristianos",
        "hombres",
        "homosexuales",
        "inmigrantes",
        "judíos",
        "lesbianas",
        "mujeres",
        "musulmanes",
    ),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


class IdentitySwap:
    """Generates counterfactual sentences by swapping identity terms."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others = {
            term: [*group[i + 1 :], *group[:i]]
            for group in groups
            if len(group) > 1
            for i, term in enumerate(group)
        }

    def sentences(self, text: str) -> Iterator[str]:
        """Yield the lowercased sentences of `text` that contain an identity term."""
        sentences = _SENTENCE.findall(text.lower())
        return (
            sentence
            for sentence in sentences
            if not self._others.keys().isdisjoint(_WORD.findall(sentence))
        )

    def swapped(self, sentence: str, variant: int) -> str:
        """Replace each identity term in a lowercase sentence with the alternative selected by `variant`."""

        def replace_term(match: re.Match) -> str:
            alternatives = self._others.get(match[0], [match[0]])
            return alternatives[variant % len(alternatives)]

        return _WORD.sub(replace_term, sentence)
