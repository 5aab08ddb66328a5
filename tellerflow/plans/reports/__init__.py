"""Dashboard and investigation reports. Amounts are never summed across currencies."""
