"""Code lists that decide which rows a report counts.

These are business constants of the acquirer's data model; they are kept
together here so every report reads the same definitions.
"""

# Transaction statuses that count as settled, compared lower-cased.
SETTLED_STATUSES = ("paid", "reserved", "commissioned")

# Statuses whose income is a decline fee.
DECLINE_STATUSES = ("Rejected", "Cancelled", "Failed", "Expired", "Blocked", "Declined")

# Sale-like transaction types.
SALE_TYPES = ("Sale", "Sale with Cashback")

# The chargeback family of transaction types.
CHARGEBACK_TYPES = (
    "Chargeback", "Refund Chargeback", "Second Chargeback", "Representment",
    "Dispute", "Dispute Response", "Pre-Arbitration", "Dispute Reversal",
    "Liability Assignment", "Chargeback Reversal",
)

# Ledger event types.
EVENT_SALE = 0
EVENT_HIGH_RISK_WARNING = 8
EVENT_CHARGEBACK = 11
EVENT_REVERSAL = 12
EVENT_REPRESENTMENT = 13
EVENT_SECOND_CHARGEBACK = 61
EVENT_DISPUTE = 71
EVENT_DISPUTE_RESPONSE = 73
EVENT_PRE_ARBITRATION = 74
EVENT_DISPUTE_REVERSAL = 77
EVENT_ARBITRATION = 79
EVENT_TYPES = (0, 8, 11, 12, 13, 61, 71, 73, 74, 77, 79)

# Dispute reason rows of this gateway transaction type carry the reason.
DISPUTE_REASON_TRAN_TYPE = 45

# Store, terminal and merchant codes.
STORE_LIVE = 2
STORE_CLOSED = 0
TERMINAL_LIVE = 1
MERCHANT_TYPE_WITH_TERMINALS = 6
MERCHANT_TYPE_PAYMENT_FACILITATOR = 15
TERMINAL_CLASS_POINT_OF_SALE = -2

# Transaction classes 1 to 3 are card not present; class 6 is excluded from returns.
CARD_NOT_PRESENT_CLASSES = (1, 2, 3)
EXCLUDED_CLASS = 6

# Mastercard fee processing codes in clearing records: sale and refund.
FEE_CODE_SALE = "19"
FEE_CODE_REFUND = "29"

# ISO 4217 alphabetic to numeric currency codes.
CURRENCY_NUMERIC = {
    "AED": "784", "AFN": "971", "ALL": "008", "AMD": "051", "ANG": "532", "AOA": "973", "ARS": "032", "AUD": "036",
    "AWG": "533", "AZN": "944", "BAM": "977", "BBD": "052", "BDT": "050", "BGN": "975", "BHD": "048", "BIF": "108",
    "BMD": "060", "BND": "096", "BOB": "068", "BOV": "984", "BRL": "986", "BSD": "044", "BTN": "064", "BWP": "072",
    "BYN": "933", "BZD": "084", "CAD": "124", "CDF": "976", "CHE": "947", "CHF": "756", "CHW": "948", "CLF": "990",
    "CLP": "152", "CNY": "156", "COP": "170", "COU": "970", "CRC": "188", "CUC": "931", "CUP": "192", "CVE": "132",
    "CZK": "203", "DJF": "262", "DKK": "208", "DOP": "214", "DZD": "012", "EGP": "818", "ERN": "232", "ETB": "230",
    "EUR": "978", "FJD": "242", "FKP": "238", "GBP": "826", "GEL": "981", "GHS": "936", "GIP": "292", "GMD": "270",
    "GNF": "324", "GTQ": "320", "GYD": "328", "HKD": "344", "HNL": "340", "HRK": "191", "HTG": "332", "HUF": "348",
    "IDR": "360", "ILS": "376", "INR": "356", "IQD": "368", "IRR": "364", "ISK": "352", "JMD": "388", "JOD": "400",
    "JPY": "392", "KES": "404", "KGS": "417", "KHR": "116", "KMF": "174", "KPW": "408", "KRW": "410", "KWD": "414",
    "KYD": "136", "KZT": "398", "LAK": "418", "LBP": "422", "LKR": "144", "LRD": "430", "LSL": "426", "LYD": "434",
    "MAD": "504", "MDL": "498", "MGA": "969", "MKD": "807", "MMK": "104", "MNT": "496", "MOP": "446", "MRU": "929",
    "MUR": "480", "MVR": "462", "MWK": "454", "MXN": "484", "MXV": "979", "MYR": "458", "MZN": "943", "NAD": "516",
    "NGN": "566", "NIO": "558", "NOK": "578", "NPR": "524", "NZD": "554", "OMR": "512", "PAB": "590", "PEN": "604",
    "PGK": "598", "PHP": "608", "PKR": "586", "PLN": "985", "PYG": "600", "QAR": "634", "RON": "946", "RSD": "941",
    "RUB": "643", "RWF": "646", "SAR": "682", "SBD": "090", "SCR": "690", "SDG": "938", "SEK": "752", "SGD": "702",
    "SHP": "654", "SLE": "925", "SLL": "694", "SOS": "706", "SRD": "968", "SSP": "728", "STN": "930", "SVC": "222",
    "SYP": "760", "SZL": "748", "THB": "764", "TJS": "972", "TMT": "934", "TND": "788", "TOP": "776", "TRY": "949",
    "TTD": "780", "TWD": "901", "TZS": "834", "UAH": "980", "UGX": "800", "USD": "840", "USN": "997", "UYI": "940",
    "UYU": "858", "UYW": "927", "UZS": "860", "VED": "926", "VES": "928", "VND": "704", "VUV": "548", "WST": "882",
    "XAF": "950", "XCD": "951", "XCG": "532", "XDR": "960", "XOF": "952", "XPF": "953", "XSU": "994", "XUA": "965",
    "YER": "886", "ZAR": "710", "ZMW": "967", "ZWG": "924", "ZWL": "932",
}

# ISO 4217 minor-unit exponents (currencies not listed use 2).
CURRENCY_MINOR_UNITS = {"JPY": 0, "HUF": 2, "CZK": 2}
