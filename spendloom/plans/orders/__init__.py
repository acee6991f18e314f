"""Reports on purchase orders and the exchange rates used to convert them."""
