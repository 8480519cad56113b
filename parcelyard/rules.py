"""Business rule constants. Jobs accept the configurable ones as arguments."""

from datetime import datetime
from decimal import Decimal

# The warehouse fulfils orders placed strictly after this timestamp.
CUTOVER = datetime(2017, 3, 26)

# Status of an order line that has not been fulfilled yet.
OPEN_STATUS = "New order"

# Order line product IDs with no catalogue entry. The first two are order-level charges.
SHIPPING = "shipping"
DISCOUNT = "discount"
PSEUDO_PRODUCTS = (SHIPPING, DISCOUNT, "six-month", "the-forecast", "gift", "none")

# Fulfilment steps, in order. Each has an ``is_<step>`` flag on every order line.
FULFILMENT_STEPS = ("approved", "exported", "sent", "dispatched")

# Multiplier that converts a VAT-inclusive price to the net price reported by the shop.
NET_FACTOR = Decimal("0.8")
VAT_CODE = 20
CURRENCY = "GBP"

# Default product feed cutoff: only items available before this timestamp are included.
FEED_AS_OF = datetime(2018, 1, 1)

# Retention cutoff: the built-in erasure query covers completed orders placed before this timestamp.
ERASE_BEFORE = datetime(2017, 12, 15)

HOUSE_BRAND = "House Brand"
COURIER = "Dispatched next business day (UPS)"
PRODUCT_LINK_PREFIX = "https://shop.example/products/edit/"
NO_RATES_MESSAGE = "No rates found for the supplied shipment"
