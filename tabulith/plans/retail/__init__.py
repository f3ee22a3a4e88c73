"""Loading, auditing and reporting for a retailer's products, customers and orders."""
