"""Codes and names that the market's source systems and report consumers depend on."""

# Distributor groups that are never resettled, and the sentinel ID for rows not assigned to a group.
EXCLUDED_GROUPS = (12, 19, 20)
UNASSIGNED_GROUP = -1

# The regulator's definitive price version; all others are provisional.
DEFINITIVE_VERSION = "ITD"

# Metered quantities are priced using only nodes at this voltage.
PRICING_VOLTAGE = "220"

# Invoice concept classes, and the sales articles they are booked to.
ENERGY_CLASS = "Energía"
POWER_CLASS = "Potencia"
ENERGY_ARTICLE = "VENTA PPA ENERGIA"
POWER_ARTICLE = "VENTA PPA POTENCIA"

# Invoice document types.
INVOICE = "FA"
CREDIT_NOTE = "NC"
DEBIT_NOTE = "ND"


class Sheets:
    """Report sheet names, also used to identify the source of an amount."""

    README = "README"
    STATEMENT = "ReliquidacionEFACT"
    METERED_STATEMENT = "ReliquidacionCEN"
    WITHDRAWALS = "ResumenRetiros"
    MONTHLY = "ResumenMensual"
    ISSUED = "FACT_EMITIDA"
    ISSUED_ENERGY = "SIGGE_E"
    ISSUED_POWER = "SIGGE_P"
    ESTIMATED = "FACT_EST_EFACT"
    LEDGER = "FACT_REAL"
    DEFINITIVE = "EFACT_CNE"
    DEFINITIVE_LV = "EfactCNE_BT"
    METERED_ENERGY = "CEN_Energia"
    METERED_POWER = "CEN_Potencia"
    METERED_LV = "CEN_EnergiaBT"
    METERED_AS_BILLED = "FACT_EST_CEN"
    METERED_AS_DEFINITIVE = "EFACT_EST_CEN"
    NO_DATA = "SIN_DATA"
    RATES = "INTERESES"
    SUMMARY = "Resumen"
