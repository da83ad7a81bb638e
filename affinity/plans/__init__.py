"""Building blocks for scalable query plans: materialized intermediates, skew-resistant joins and global ordering."""
