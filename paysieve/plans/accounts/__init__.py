"""Account behaviour and customer profiles."""
