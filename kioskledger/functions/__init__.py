"""Column expressions: the business rules, dates, money, labels and markup."""
