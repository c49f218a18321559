"""Relation and type codes used in the registry's files and tables."""

from dataclasses import dataclass

# Relation codes of the typed graph: the role an edge's source has in the destination company.
CONTROL = 100
LEGAL_REP = 101
EXECUTIVE = 102
POSITION = 103
MINORITY = 104

PROPAGATING_RELATIONS = (CONTROL, LEGAL_REP, EXECUTIVE, POSITION)
INVESTMENT_RELATIONS = (CONTROL, MINORITY)

# Investor type codes that stand for natural persons; every other code is an institution.
PERSON_INVESTOR_TYPES = ("20", "21", "22", "30", "35", "36", "77")


@dataclass(frozen=True)
class CodeBook:
    """The codes a graph uses for its vertex types and legal-representative edges."""

    enterprise: int
    person: int
    other_body: int
    unlisted: int
    legal_rep: int


HOLDER_CODES = CodeBook(
    enterprise=100, person=101, other_body=102, unlisted=110, legal_rep=105
)
GROUP_CODES = CodeBook(
    enterprise=1, person=2, other_body=3, unlisted=0, legal_rep=LEGAL_REP
)
