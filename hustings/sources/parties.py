"""Default party lookup tables, used when the data directory does not provide its own."""

from pyspark.sql import DataFrame, SparkSession

from hustings.runtime import create_small_dataframe
from hustings.sources.schemas import CANDIDATE_PARTIES, PARTY_BLOCS, to_ddl

# The party of each candidate in the 2017 and 2022 French presidential elections.
PARTY_BY_CANDIDATE = {
    "LE PEN": "RN",
    "FILLON": "LR",
    "MACRON": "LREM",
    "MÉLENCHON": "FI",
    "DUPONT-AIGNAN": "DLF",
    "HAMON": "PS",
    "LASSALLE": "DIV",
    "ARTHAUD": "LO",
    "POUTOU": "NPA",
    "ASSELINEAU": "UPR",
    "CHEMINADE": "SP",
    "ZEMMOUR": "REC",
    "PÉCRESSE": "LR",
    "HIDALGO": "PS",
    "JADOT": "EELV",
    "ROUSSEL": "PCF",
}

# The political bloc of each of those parties.
BLOC_BY_PARTY = {
    "FI": "GAUCHE",
    "PS": "GAUCHE",
    "LO": "GAUCHE",
    "NPA": "GAUCHE",
    "EELV": "GAUCHE",
    "PCF": "GAUCHE",
    "LREM": "CENTRE",
    "RN": "DROITE",
    "LR": "DROITE",
    "DLF": "DROITE",
    "REC": "DROITE",
    "DIV": "DIVERS",
    "UPR": "DIVERS",
    "SP": "DIVERS",
}


def standard_candidate_parties(spark: SparkSession) -> DataFrame:
    """Return :data:`PARTY_BY_CANDIDATE` as a ``candidate_parties`` table."""
    rows = [
        (row_id, *entry) for row_id, entry in enumerate(PARTY_BY_CANDIDATE.items(), 1)
    ]
    return create_small_dataframe(spark, rows, to_ddl(CANDIDATE_PARTIES))


def standard_party_blocs(spark: SparkSession) -> DataFrame:
    """Return :data:`BLOC_BY_PARTY` as a ``party_blocs`` table."""
    return create_small_dataframe(spark, BLOC_BY_PARTY.items(), to_ddl(PARTY_BLOCS))
