-- The four kinds of bad event.
SELECT unnest(['die', 'broke_item', 'lost_duel_pc', 'lost_duel_team']) AS kind
