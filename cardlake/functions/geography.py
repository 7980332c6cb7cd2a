"""Country groupings used by the quarterly network returns.

Membership lists are public facts (EU, EEA and SEPA membership, the European
micro-states) written as ISO 3166 alpha-2 codes.
"""

# European Union member states.
EU = ("AT", "BE", "BG", "HR", "CY", "CZ", "DK", "EE", "FI", "FR", "DE", "GR", "HU", "IE", "IT", "LV",
      "LT", "LU", "MT", "NL", "PL", "PT", "RO", "SK", "SI", "ES", "SE")

# European Economic Area: the EU plus Iceland, Liechtenstein and Norway.
EEA = EU + ("IS", "LI", "NO")

# The United Kingdom with Gibraltar and the Crown dependencies: one home market in the Visa return.
UK_AND_DEPENDENCIES = ("GB", "GI", "JE", "GG", "IM")

# European micro-states with Visa rules of their own.
MICRO_STATES = ("AD", "MC", "SM", "VA")

# European countries of the Visa return outside the EEA and the home market.
EUROPE_OTHER = MICRO_STATES + ("CH", "TR", "IL")

# Merchant categories counted as everyday spend in the Visa return.
EVERYDAY_SPEND_MCCS = ("4111", "4112", "4131", "4900", "5411", "5541", "5542", "8398", "9311")
