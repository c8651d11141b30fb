"""Orders and order lines: order values, discounts, promotions and search documents."""
