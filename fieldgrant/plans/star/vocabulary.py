"""Category labels for persons, farms, organizations and crops in the star schema."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from fieldgrant.functions.numbers import bucketize
from fieldgrant.functions.text import classify_by_keywords, fill_null
from fieldgrant.sources.store import NOT_SPECIFIED

# Band label -> maximum age (inclusive).
AGE_BANDS = {
    "MENOR": 17,
    "JOVEN (18-25)": 25,
    "ADULTO JOVEN (26-35)": 35,
    "ADULTO (36-45)": 45,
    "ADULTO MADURO (46-55)": 55,
    "ADULTO MAYOR (56-65)": 65,
    "TERCERA EDAD (66-75)": 75,
}
BROAD_AGE_BANDS = {"MENOR": 17, "JOVEN": 30, "ADULTO": 50, "ADULTO MAYOR": 65}

# Band label -> maximum farm size in hectares (inclusive).
FARM_BANDS = {
    "SIN TIERRA": 0,
    "MICRO (<= 0.5 ha)": 0.5,
    "MINIFUNDIO (0.5-1 ha)": 1,
    "PEQUEÑO (1-2 ha)": 2,
    "PEQUEÑO-MEDIANO (2-5 ha)": 5,
    "MEDIANO (5-10 ha)": 10,
    "MEDIANO-GRANDE (10-20 ha)": 20,
    "GRANDE (20-50 ha)": 50,
}
BROAD_FARM_BANDS = {"PEQUEÑO (1-5 ha)": 5, "MEDIANO (5-10 ha)": 10}

# Label -> keywords. Order matters: the first matching label is used.
ORGANIZATION_TYPES = {
    "COOPERATIVA": ("COOP",),
    "ASOCIACION": ("ASOC",),
    "JUNTA": ("JUNTA",),
    "CENTRO": ("CENTRO",),
    "COMITE": ("COMITE",),
    "UNION": ("UNION",),
    "FEDERACION": ("FEDERACION",),
    "FUNDACION": ("FUNDACION",),
    "EMPRESA": ("EMPRESA",),
}
ORGANIZATION_SECTORS = {
    "AGRICOLA": ("AGRICOLA", "AGRICULTORES"),
    "GANADERA": ("GANADERO", "GANADERIA"),
    "PECUARIA": ("PECUARIO", "PECUARIA"),
    "AGROINDUSTRIAL": ("AGROINDUSTRIAL",),
    "CAMPESINA": ("CAMPESINO", "CAMPESINA"),
    "PRODUCTORES": ("PRODUCTOR",),
    "MUJERES": ("MUJERES", "FEMENINO"),
}
CROP_CATEGORIES = {
    "MAIZ": ("MAIZ",),
    "ARROZ": ("ARROZ",),
    "SOYA": ("SOYA",),
    "FREJOL": ("FREJOL", "FRIJOL"),
    "CACAO": ("CACAO",),
    "CAFE": ("CAFE",),
    "BANANO/PLATANO": ("BANANO", "PLATANO"),
    "PAPA": ("PAPA",),
    "YUCA": ("YUCA",),
    "TOMATE": ("TOMATE",),
    "CEBOLLA": ("CEBOLLA",),
    "HORTALIZAS": ("HORTALIZA", "VERDURA"),
    "FRUTAS": ("FRUTA",),
    "PASTOS/FORRAJES": ("PASTO", "FORRAJE"),
}

SPANISH_WEEKDAYS = "Lunes Martes Miércoles Jueves Viernes Sábado Domingo".split()
SPANISH_MONTHS = """
    Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre
""".split()


def age_band(age: Column) -> Column:
    """Bucket an age into one of eight bands."""
    return fill_null(
        bucketize(age, AGE_BANDS, "TERCERA EDAD AVANZADA (>75)"), NOT_SPECIFIED
    )


def broad_age_band(age: Column) -> Column:
    """Bucket an age into one of five broad bands."""
    return fill_null(bucketize(age, BROAD_AGE_BANDS, "TERCERA EDAD"), "DESCONOCIDO")


def farm_band(hectares: Column) -> Column:
    """Bucket a farm size into one of nine bands. Negative sizes are treated as missing."""
    band = bucketize(hectares, FARM_BANDS, "MUY GRANDE (>50 ha)")
    return when(hectares >= 0, band).otherwise(NOT_SPECIFIED)


def broad_farm_band(hectares: Column) -> Column:
    """Bucket a farm size into one of four broad bands, preserving nulls."""
    band = bucketize(hectares, BROAD_FARM_BANDS, "GRANDE (> 10 ha)")
    return when(hectares < 1, "MICRO (< 1 ha)").otherwise(band)


def crop_category(crop_name: Column) -> Column:
    """Categorize an uppercase, possibly free-text crop name by keyword."""
    return classify_by_keywords(crop_name, CROP_CATEGORIES, "OTROS CULTIVOS")
