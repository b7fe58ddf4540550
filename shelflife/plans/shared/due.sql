-- The matched plans whose deadline lies in the year up to the day of their pull.
-- needs: matched_plans
FROM matched_plans WHERE plan_at > (as_of - 365)::TIMESTAMP AND plan_at <= as_of::TIMESTAMP
