"""Exam vocabulary as data: column lists, renames and code-to-label codebooks.

Operators elsewhere are generic over column names; everything specific to the
exam's microdata layout lives here.
"""

from __future__ import annotations

# The 28 candidate columns of the bronze layer, in file order.
CANDIDATE_COLUMNS = [
    "NU_INSCRICAO", "NU_ANO", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_ESTADO_CIVIL", "TP_COR_RACA",
    "TP_ST_CONCLUSAO", "TP_ANO_CONCLUIU", "TP_ESCOLA", "IN_TREINEIRO", "CO_MUNICIPIO_PROVA",
    "NO_MUNICIPIO_PROVA", "CO_UF_PROVA", "SG_UF_PROVA", "TP_PRESENCA_CN", "TP_PRESENCA_CH",
    "TP_PRESENCA_LC", "TP_PRESENCA_MT", "CO_PROVA_MT", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC",
    "NU_NOTA_MT", "TX_RESPOSTAS_MT", "TP_STATUS_REDACAO", "NU_NOTA_REDACAO", "Q006", "Q025",
]

# Columns of the delivered edition files: 2021 files carry the first 14, 2022 files add TP_LINGUA.
DELIVERED_COLUMNS = [
    "NU_INSCRICAO", "NU_ANO", "TP_FAIXA_ETARIA", "TP_SEXO", "TP_ST_CONCLUSAO", "TP_ESCOLA",
    "CO_MUNICIPIO_PROVA", "NO_MUNICIPIO_PROVA", "SG_UF_PROVA", "NU_NOTA_CN", "NU_NOTA_CH",
    "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO", "TP_LINGUA",
]

EDITIONS = ("2021", "2022")
GOLD_EDITION = "2022"

# Score columns per exam area, in the order areas are reported.
SCORE_COLUMNS = {
    "CN": "NU_NOTA_CN",
    "CH": "NU_NOTA_CH",
    "LC": "NU_NOTA_LC",
    "MT": "NU_NOTA_MT",
    "REDACAO": "NU_NOTA_REDACAO",
}

# Renames applied when silver becomes gold.
GOLD_RENAMES = {"NU_INSCRICAO": "INSCRICAO", "TP_FAIXA_ETARIA": "FAIXA_ETARIA"}

# Readable names of the score projection (gold column -> published name).
SCORE_RENAMES = {
    "INSCRICAO": "INSCRICAO",
    "NU_NOTA_CN": "NOTA_CIENCIA_NATUREZA",
    "NU_NOTA_CH": "NOTA_CIENCIAS_HUMANAS",
    "NU_NOTA_LC": "NOTA_LINGUAGEM_CODIGOS",
    "NU_NOTA_MT": "NOTA_MATEMATICA",
    "NU_NOTA_REDACAO": "NOTA_REDACAO",
    "FAIXA_ETARIA": "FAIXA_ETARIA",
    "SG_UF_PROVA": "UF_PROVA",
}

# Mean columns of the state score aggregate (score projection name -> mean name).
STATE_MEAN_NAMES = {
    "NOTA_CIENCIA_NATUREZA": "MEDIA_CIENCIA_NATUREZA",
    "NOTA_CIENCIAS_HUMANAS": "MEDIA_CIENCIA_HUMANAS",
    "NOTA_LINGUAGEM_CODIGOS": "MEDIA_LINGUAGEM_CODIGOS",
    "NOTA_MATEMATICA": "MEDIA_MATEMATICA",
    "NOTA_REDACAO": "MEDIA_REDACAO",
}

# Renames of the profile count by municipality name (gold column -> published name).
PROFILE_RENAMES = {
    "YEAR": "ANO",
    "FAIXA_ETARIA": "FAIXA_ETARIA",
    "TP_SEXO": "SEXO",
    "TP_ST_CONCLUSAO": "ANO_CONCLUSAO",
    "TP_ESCOLA": "TIPO_ESCOLA",
    "NO_MUNICIPIO_PROVA": "MUNICIPIO_PROVA",
    "SG_UF_PROVA": "UF_PROVA",
}

# Age band codebook of the exam (code -> label), codes 1 to 20.
AGE_BAND_LABELS = {
    "1": "Menor de 17 anos",
    "2": "17 anos",
    "3": "18 anos",
    "4": "19 anos",
    "5": "20 anos",
    "6": "21 anos",
    "7": "22 anos",
    "8": "23 anos",
    "9": "24 anos",
    "10": "25 anos",
    "11": "Entre 26 e 30 anos",
    "12": "Entre 31 e 35 anos",
    "13": "Entre 36 e 40 anos",
    "14": "Entre 41 e 45 anos",
    "15": "Entre 46 e 50 anos",
    "16": "Entre 51 e 55 anos",
    "17": "Entre 56 e 60 anos",
    "18": "Entre 61 e 65 anos",
    "19": "Entre 66 e 70 anos",
    "20": "Maior 70",
}

# School type codebook (code -> label).
SCHOOL_TYPE_LABELS = {
    "1": "Não Respondeu",
    "2": "Pública",
    "3": "Privada",
}

# The 27 federative unit abbreviations, upper case.
STATE_ABBREVIATIONS = [
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
]

# Answer-sheet alphabet: options A..E, '.' for a blank and '*' for a double mark.
ANSWER_ALPHABET = "ABCDE.*"
ITEMS_PER_BOOKLET = 45
