"""Restaurant analytics: customer purchases and the costs and benefits of the loyalty program."""
